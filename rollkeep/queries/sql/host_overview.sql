WITH recent_cpu AS (
    SELECT * FROM win_cpu WHERE host IS NOT NULL
    QUALIFY time = max(time) OVER (PARTITION BY host, date_trunc('minute', time))
        AND time > TIMESTAMP '2024-01-02'
),
cpu AS (
    SELECT host, time_bucket(INTERVAL 10 MINUTE, time) AS time,
        avg(Percent_User_Time) FILTER (NOT isnan(Percent_User_Time)) AS cpu_user
    FROM recent_cpu GROUP BY ALL
),
recent_mem AS (
    SELECT * FROM win_mem WHERE host IS NOT NULL
    QUALIFY time = max(time) OVER (PARTITION BY host, date_trunc('minute', time))
        AND time > TIMESTAMP '2024-01-02'
),
mem AS (
    SELECT host, time_bucket(INTERVAL 10 MINUTE, time) AS time,
        avg(Available_Bytes) AS mem_available
    FROM recent_mem GROUP BY ALL
),
recent_disk AS (
    SELECT * FROM win_disk WHERE host IS NOT NULL
    QUALIFY time = max(time) OVER (PARTITION BY host, date_trunc('minute', time))
        AND time > TIMESTAMP '2024-01-02'
),
disk AS (
    SELECT host, time_bucket(INTERVAL 10 MINUTE, time) AS time,
        avg(Percent_Free_Space) FILTER (NOT isnan(Percent_Free_Space)) AS disk_free_percent
    FROM recent_disk GROUP BY ALL
)
SELECT host, time, cpu_user, mem_available, disk_free_percent
FROM cpu FULL JOIN mem USING (host, time) FULL JOIN disk USING (host, time)
WHERE coalesce(cpu_user, mem_available, disk_free_percent) IS NOT NULL
