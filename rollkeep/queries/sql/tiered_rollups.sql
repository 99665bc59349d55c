WITH thinned AS (
    SELECT * FROM win_cpu WHERE host IS NOT NULL
    QUALIFY time = max(time) OVER (PARTITION BY host, date_trunc('minute', time))
),
tiered AS (
    SELECT unnest(['10min', '1h', '1d']) AS tier, host,
        unnest([time_bucket(INTERVAL 10 MINUTE, time), date_trunc('hour', time), date_trunc('day', time)]) AS time,
        Percent_User_Time AS value
    FROM thinned WHERE isfinite(Percent_User_Time)
)
SELECT tier, host, time, count(*) AS samples, avg(value) AS mean_user, min(value) AS min_user, max(value) AS max_user
FROM tiered GROUP BY ALL
