WITH errors AS (
    SELECT host, time, count(*) AS errors
    FROM (SELECT DISTINCT * FROM win_eventlog)
    WHERE host IS NOT NULL AND lower(trim(severity, ' ')) IN ('error', 'critical')
    GROUP BY ALL
),
load AS (
    SELECT e.host, e.time, errors, count(c.value) AS cpu_samples, avg(c.value) AS mean_user, max(c.value) AS peak_user
    FROM errors e
    LEFT JOIN (SELECT host, time, Percent_User_Time AS value FROM win_cpu WHERE isfinite(Percent_User_Time)) c
        ON c.host = e.host AND c.time > e.time - INTERVAL 10 MINUTE AND c.time <= e.time
    GROUP BY ALL
),
memory AS (
    SELECT host, time AS mem_time, max(Available_Bytes) AS mem_available
    FROM win_mem WHERE Available_Bytes IS NOT NULL GROUP BY ALL
)
SELECT l.*, mem_time, mem_available
FROM load l ASOF LEFT JOIN memory m ON l.host = m.host AND l.time >= m.mem_time
