WITH thinned AS (
    SELECT * FROM win_cpu WHERE host IS NOT NULL
    QUALIFY time = max(time) OVER (PARTITION BY host, date_trunc('minute', time))
),
raw_bins AS (
    SELECT host, time_bucket(INTERVAL 10 MINUTE, time) AS bin,
        avg(Percent_User_Time) AS raw_mean, max(Percent_User_Time) AS raw_peak
    FROM win_cpu WHERE host IS NOT NULL AND isfinite(Percent_User_Time) GROUP BY ALL
),
thinned_bins AS (
    SELECT host, time_bucket(INTERVAL 10 MINUTE, time) AS bin,
        avg(Percent_User_Time) AS thinned_mean, max(Percent_User_Time) AS thinned_peak
    FROM thinned WHERE isfinite(Percent_User_Time) GROUP BY ALL
),
compared AS (
    SELECT *, if(abs(raw_mean - thinned_mean) < 1e-9, 0, abs(raw_mean - thinned_mean)) AS difference
    FROM raw_bins LEFT JOIN thinned_bins USING (host, bin)
)
SELECT host, count(difference) AS bins, avg(difference) AS mean_abs_error, max(difference) AS max_abs_error,
    max(raw_peak) AS raw_peak, max(thinned_peak) AS thinned_peak
FROM compared GROUP BY ALL HAVING bins > 0
