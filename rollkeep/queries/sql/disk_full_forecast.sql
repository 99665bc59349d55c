WITH means AS (
    SELECT host, instance, time_bucket(INTERVAL 10 MINUTE, time) AS bin, avg(Free_Megabytes) AS free
    FROM win_disk
    WHERE host IS NOT NULL AND instance IS NOT NULL AND Free_Megabytes IS NOT NULL AND time > TIMESTAMP '2024-01-02'
    GROUP BY ALL
),
lines AS (
    SELECT host, instance, count(*) AS bins,
        regr_slope(free, days_from_now) AS mb_per_day, regr_intercept(free, days_from_now) AS free_mb_now
    FROM (SELECT *, date_diff('second', TIMESTAMP '2024-01-31', bin) / 86400 AS days_from_now FROM means)
    GROUP BY ALL HAVING max(bin) >= min(bin) + INTERVAL 24 HOUR
)
SELECT *, CASE WHEN mb_per_day < -0.001 THEN greatest(free_mb_now, 0) / -mb_per_day END AS days_left FROM lines
