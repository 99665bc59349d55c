WITH recent AS (
    SELECT * FROM win_cpu WHERE host IS NOT NULL
    QUALIFY time = max(time) OVER (PARTITION BY host, date_trunc('minute', time))
        AND time > TIMESTAMP '2024-01-02'
),
means AS (
    SELECT host, time_bucket(INTERVAL 10 MINUTE, time) AS time, avg(Percent_User_Time) AS mean
    FROM recent WHERE isfinite(Percent_User_Time) GROUP BY ALL
),
history AS (
    SELECT host, Percent_User_Time AS value
    FROM win_cpu_mean_downsampled WHERE time < TIMESTAMP '2024-01-02' AND isfinite(Percent_User_Time)
),
baselines AS (SELECT host, median(value) AS baseline FROM history GROUP BY host HAVING count(*) >= 6),
levels AS (
    SELECT host, baseline, median(abs(value - baseline)) AS spread
    FROM history JOIN baselines USING (host) GROUP BY 1, 2
)
SELECT host, time, mean AS mean_user, baseline, spread, (mean - baseline) / (1.4826 * nullif(spread, 0)) AS score
FROM means LEFT JOIN levels USING (host)
