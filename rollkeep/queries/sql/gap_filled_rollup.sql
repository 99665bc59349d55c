WITH recent AS (
    SELECT * FROM win_cpu WHERE host IS NOT NULL
    QUALIFY time = max(time) OVER (PARTITION BY host, date_trunc('minute', time))
        AND time > TIMESTAMP '2024-01-02'
),
means AS (
    SELECT host, time_bucket(INTERVAL 10 MINUTE, time) AS time, avg(Percent_User_Time) AS mean
    FROM recent WHERE isfinite(Percent_User_Time) GROUP BY ALL
),
spans AS (
    SELECT *, lead(mean) OVER in_order AS next_mean, date_diff('minute', time, lead(time) OVER in_order) AS minutes
    FROM means WINDOW in_order AS (PARTITION BY host ORDER BY time)
)
SELECT host, time, mean AS Percent_User_Time, false AS filled FROM means
UNION ALL
SELECT host, time + to_minutes(passed), mean + (next_mean - mean) * passed / minutes, true
FROM (SELECT *, unnest(range(10, minutes, 10)) AS passed FROM spans WHERE minutes <= 60)
