WITH samples AS (
    SELECT host, time, Percent_User_Time AS value FROM win_cpu WHERE host IS NOT NULL AND isfinite(Percent_User_Time)
),
placed AS (
    SELECT *, CASE
        WHEN max(value) OVER bin_1440 - min(value) OVER bin_1440 <= 20 THEN 1440
        WHEN max(value) OVER bin_360 - min(value) OVER bin_360 <= 20 THEN 360
        WHEN max(value) OVER bin_60 - min(value) OVER bin_60 <= 20 THEN 60
        WHEN max(value) OVER bin_10 - min(value) OVER bin_10 <= 20 THEN 10
        ELSE 1 END AS width_minutes
    FROM samples
    WINDOW
        bin_1440 AS (PARTITION BY host, time_bucket(INTERVAL 1440 MINUTE, time)),
        bin_360 AS (PARTITION BY host, time_bucket(INTERVAL 360 MINUTE, time)),
        bin_60 AS (PARTITION BY host, time_bucket(INTERVAL 60 MINUTE, time)),
        bin_10 AS (PARTITION BY host, time_bucket(INTERVAL 10 MINUTE, time))
)
SELECT host, time_bucket(to_minutes(width_minutes), time) AS time, width_minutes,
    count(*) AS samples, avg(value) AS mean_user, min(value) AS min_user, max(value) AS max_user
FROM placed GROUP BY ALL
