WITH recent AS (
    SELECT * FROM win_cpu WHERE host IS NOT NULL
    QUALIFY time = max(time) OVER (PARTITION BY host, date_trunc('minute', time))
        AND time > TIMESTAMP '2024-01-02'
),
means AS (
    SELECT host, time_bucket(INTERVAL 10 MINUTE, time) AS time,
        avg(Percent_User_Time) FILTER (NOT isnan(Percent_User_Time)) AS Percent_User_Time,
        avg(Percent_Privileged_Time) FILTER (NOT isnan(Percent_Privileged_Time)) AS Percent_Privileged_Time,
        avg(Percent_DPC_Time) FILTER (NOT isnan(Percent_DPC_Time)) AS Percent_DPC_Time,
        avg(Percent_Interrupt_Time) FILTER (NOT isnan(Percent_Interrupt_Time)) AS Percent_Interrupt_Time
    FROM recent GROUP BY ALL
),
rollups AS (SELECT * FROM means WHERE COLUMNS(*) IS NOT NULL),
new_values AS (SELECT * FROM rollups UNPIVOT (becomes FOR field IN (COLUMNS('^Percent')))),
stored_values AS (
    SELECT * FROM win_cpu_mean_downsampled UNPIVOT INCLUDE NULLS (was FOR field IN (COLUMNS('^Percent')))
),
compared AS (
    SELECT host, time,
        count(*) FILTER (was IS NULL OR isnan(was) OR was <> becomes AND abs(was - becomes) > 0.000001) AS changed
    FROM new_values JOIN stored_values USING (host, time, field) GROUP BY ALL
)
SELECT host, time, if(changed > 0, 'update', 'same') AS action, changed::INTEGER AS changed_fields FROM compared
UNION ALL
SELECT host, time, 'insert', NULL FROM rollups ANTI JOIN win_cpu_mean_downsampled USING (host, time)
UNION ALL
SELECT host, time, if(time < TIMESTAMP '2024-01-02', 'history', 'orphan'), NULL
FROM win_cpu_mean_downsampled ANTI JOIN rollups USING (host, time)
