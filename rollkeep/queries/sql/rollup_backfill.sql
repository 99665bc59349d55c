WITH expired AS (
    SELECT * FROM win_cpu WHERE host IS NOT NULL
    QUALIFY time = max(time) OVER (PARTITION BY host, date_trunc('minute', time))
        AND time < TIMESTAMP '2024-01-02'
),
means AS (
    SELECT host, time_bucket(INTERVAL 10 MINUTE, time) AS time,
        avg(Percent_User_Time) FILTER (NOT isnan(Percent_User_Time)) AS Percent_User_Time,
        avg(Percent_Privileged_Time) FILTER (NOT isnan(Percent_Privileged_Time)) AS Percent_Privileged_Time,
        avg(Percent_DPC_Time) FILTER (NOT isnan(Percent_DPC_Time)) AS Percent_DPC_Time,
        avg(Percent_Interrupt_Time) FILTER (NOT isnan(Percent_Interrupt_Time)) AS Percent_Interrupt_Time
    FROM expired GROUP BY ALL
),
rollups AS (SELECT * FROM means WHERE COLUMNS(*) IS NOT NULL)
SELECT * FROM rollups ANTI JOIN win_cpu_mean_downsampled USING (host, time)
