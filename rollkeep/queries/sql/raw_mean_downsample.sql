SELECT host, time_bucket(INTERVAL 10 MINUTE, time) AS time, count(*) AS samples,
    avg(Percent_User_Time) FILTER (NOT isnan(Percent_User_Time)) AS Percent_User_Time,
    avg(Percent_Privileged_Time) FILTER (NOT isnan(Percent_Privileged_Time)) AS Percent_Privileged_Time,
    avg(Percent_DPC_Time) FILTER (NOT isnan(Percent_DPC_Time)) AS Percent_DPC_Time,
    avg(Percent_Interrupt_Time) FILTER (NOT isnan(Percent_Interrupt_Time)) AS Percent_Interrupt_Time
FROM win_cpu WHERE host IS NOT NULL GROUP BY ALL
