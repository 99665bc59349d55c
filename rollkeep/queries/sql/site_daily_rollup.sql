WITH recent AS (
    SELECT * FROM win_cpu WHERE host IS NOT NULL
    QUALIFY time = max(time) OVER (PARTITION BY host, date_trunc('minute', time))
        AND time > TIMESTAMP '2024-01-02'
),
means AS (
    SELECT host, time_bucket(INTERVAL 10 MINUTE, time) AS time, avg(Percent_User_Time) AS mean
    FROM recent WHERE isfinite(Percent_User_Time) GROUP BY ALL
),
sites AS (
    SELECT host, first(site ORDER BY time DESC, site DESC) AS site FROM win_mem WHERE site IS NOT NULL GROUP BY host
)
SELECT CASE grouping(site, day) WHEN 0 THEN 'site_day' WHEN 1 THEN 'site' ELSE 'fleet' END AS grain, site, day,
    count(DISTINCT host) AS hosts, count(*) AS bins, avg(mean) AS mean_user, max(mean) AS peak_user
FROM (SELECT *, time::DATE AS day FROM means LEFT JOIN sites USING (host))
GROUP BY ROLLUP (site, day) HAVING bins > 0
