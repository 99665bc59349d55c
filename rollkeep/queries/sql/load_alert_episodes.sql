WITH RECURSIVE recent AS (
    SELECT * FROM win_cpu WHERE host IS NOT NULL
    QUALIFY time = max(time) OVER (PARTITION BY host, date_trunc('minute', time))
        AND time > TIMESTAMP '2024-01-02'
),
means AS MATERIALIZED (
    SELECT host, time_bucket(INTERVAL 10 MINUTE, time) AS time, avg(Percent_User_Time) AS mean
    FROM recent WHERE isfinite(Percent_User_Time) GROUP BY ALL
),
grown (host, opened_at, closed_at, peak_user) AS (
    SELECT host, time, time + INTERVAL 10 MINUTE, mean FROM means WHERE mean > 60 + 1e-9
    UNION ALL
    SELECT g.host, opened_at, closed_at + INTERVAL 10 MINUTE, greatest(peak_user, mean)
    FROM grown g JOIN means m ON m.host = g.host AND m.time = g.closed_at AND mean > 50 + 1e-9
),
longest AS (SELECT host, opened_at, max(closed_at) AS closed_at, max(peak_user) AS peak_user FROM grown GROUP BY ALL)
SELECT l.*, if(m.time IS NULL, 'silent', 'recovered') AS outcome
FROM longest l LEFT JOIN means m ON m.host = l.host AND m.time = l.closed_at
QUALIFY opened_at = min(opened_at) OVER (PARTITION BY l.host, closed_at)
