WITH programs AS (
    SELECT host, time_bucket(INTERVAL 10 MINUTE, time) AS time, instance,
        max(Percent_Processor_Time) FILTER (NOT isnan(Percent_Processor_Time)) AS peak_cpu,
        avg(Percent_Processor_Time) FILTER (NOT isnan(Percent_Processor_Time)) AS mean_cpu,
        count(DISTINCT pid) AS pids,
        max(Working_Set) AS peak_working_set
    FROM win_process WHERE host IS NOT NULL AND instance IS NOT NULL AND time > TIMESTAMP '2024-01-02'
    GROUP BY ALL
)
SELECT host, time, row_number() OVER (PARTITION BY host, time ORDER BY peak_cpu DESC, instance)::INTEGER AS place,
    instance, peak_cpu, mean_cpu, pids, peak_working_set
FROM programs WHERE peak_cpu IS NOT NULL
QUALIFY place <= 3
