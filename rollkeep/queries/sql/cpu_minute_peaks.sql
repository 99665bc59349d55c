SELECT date_trunc('minute', time) AS time, host,
    max(Percent_User_Time) FILTER (NOT isnan(Percent_User_Time)) AS max_user_time,
    max(Percent_Privileged_Time) FILTER (NOT isnan(Percent_Privileged_Time)) AS max_priviliged_time,
    max(Percent_DPC_Time) FILTER (NOT isnan(Percent_DPC_Time)) AS max_dpc_time,
    max(Percent_Interrupt_Time) FILTER (NOT isnan(Percent_Interrupt_Time)) AS max_interrupt_time
FROM win_cpu GROUP BY ALL ORDER BY 1
