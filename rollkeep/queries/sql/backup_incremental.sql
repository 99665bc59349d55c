WITH thinned AS (
    SELECT * FROM win_cpu WHERE host IS NOT NULL
    QUALIFY time = max(time) OVER (PARTITION BY host, date_trunc('minute', time))
)
SELECT host, time::DATE AS day, count(*) AS backup_rows, count(DISTINCT date_trunc('minute', time)) AS minutes,
    min(time) AS first_time, max(time) AS last_time
FROM thinned GROUP BY ALL
