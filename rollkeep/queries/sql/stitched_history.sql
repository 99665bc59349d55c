WITH recent AS (
    SELECT * FROM win_cpu WHERE host IS NOT NULL
    QUALIFY time = max(time) OVER (PARTITION BY host, date_trunc('minute', time))
        AND time >= TIMESTAMP '2024-01-02'
),
bins AS (
    SELECT host, time_bucket(INTERVAL 10 MINUTE, time) AS time, 'raw' AS origin, avg(Percent_User_Time) AS mean
    FROM recent WHERE isfinite(Percent_User_Time) GROUP BY ALL
    UNION ALL
    SELECT host, time, 'stored', Percent_User_Time
    FROM win_cpu_mean_downsampled WHERE time < TIMESTAMP '2024-01-02' AND isfinite(Percent_User_Time)
)
SELECT host, time::DATE AS day, origin, count(*) AS bins, avg(mean) AS mean_user, max(mean) AS peak_user
FROM bins GROUP BY ALL
