WITH recent AS (
    SELECT * FROM win_disk WHERE host IS NOT NULL AND instance IS NOT NULL
    QUALIFY time = max(time) OVER (PARTITION BY host, instance, date_trunc('minute', time))
        AND time > TIMESTAMP '2024-01-02'
),
means AS (
    SELECT host, instance, time_bucket(INTERVAL 10 MINUTE, time) AS time,
        avg(Free_Megabytes) AS Free_Megabytes,
        avg(Percent_Free_Space) FILTER (NOT isnan(Percent_Free_Space)) AS Percent_Free_Space,
        avg(Current_Disk_Queue_Length) AS Current_Disk_Queue_Length
    FROM recent GROUP BY ALL
)
SELECT * FROM means WHERE COLUMNS(*) IS NOT NULL
