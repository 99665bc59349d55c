WITH days AS (
    SELECT time::DATE AS day, host, count(*) AS samples,
        list(Percent_User_Time ORDER BY Percent_User_Time)[(95 * count(*) + 99) // 100] AS p95_user
    FROM win_cpu WHERE host IS NOT NULL AND isfinite(Percent_User_Time) GROUP BY 1, 2
)
SELECT day, row_number() OVER (PARTITION BY day ORDER BY p95_user DESC, host)::INTEGER AS place, host, p95_user, samples
FROM days QUALIFY place <= 10
