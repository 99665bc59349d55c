WITH first_samples AS (
    SELECT * FROM win_cpu WHERE host IS NOT NULL AND time <= TIMESTAMP '2024-01-29 00:05'
    QUALIFY time = max(time) OVER (PARTITION BY host, date_trunc('minute', time))
        AND time > TIMESTAMP '2023-12-31 00:05'
),
first_means AS (
    SELECT host, time_bucket(INTERVAL 10 MINUTE, time) AS time,
        avg(Percent_User_Time) FILTER (NOT isnan(Percent_User_Time)) AS Percent_User_Time,
        avg(Percent_Privileged_Time) FILTER (NOT isnan(Percent_Privileged_Time)) AS Percent_Privileged_Time,
        avg(Percent_DPC_Time) FILTER (NOT isnan(Percent_DPC_Time)) AS Percent_DPC_Time,
        avg(Percent_Interrupt_Time) FILTER (NOT isnan(Percent_Interrupt_Time)) AS Percent_Interrupt_Time
    FROM first_samples GROUP BY ALL
),
first_run AS (SELECT * FROM first_means WHERE COLUMNS(*) IS NOT NULL),
second_samples AS (
    SELECT * FROM win_cpu WHERE host IS NOT NULL
    QUALIFY time = max(time) OVER (PARTITION BY host, date_trunc('minute', time))
        AND time > TIMESTAMP '2024-01-02 00:05'
),
second_means AS (
    SELECT host, time_bucket(INTERVAL 10 MINUTE, time) AS time,
        avg(Percent_User_Time) FILTER (NOT isnan(Percent_User_Time)) AS Percent_User_Time,
        avg(Percent_Privileged_Time) FILTER (NOT isnan(Percent_Privileged_Time)) AS Percent_Privileged_Time,
        avg(Percent_DPC_Time) FILTER (NOT isnan(Percent_DPC_Time)) AS Percent_DPC_Time,
        avg(Percent_Interrupt_Time) FILTER (NOT isnan(Percent_Interrupt_Time)) AS Percent_Interrupt_Time
    FROM second_samples GROUP BY ALL
),
second_run AS (SELECT * FROM second_means WHERE COLUMNS(*) IS NOT NULL)
SELECT * FROM second_run
UNION ALL
SELECT * FROM first_run ANTI JOIN second_run USING (host, time)
