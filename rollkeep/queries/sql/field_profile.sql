-- The outer joins give an empty table one row without a time, so that its fields are still listed.
WITH samples AS (
    SELECT 'win_cpu' AS measurement, time,
        unnest(['Percent_User_Time', 'Percent_Privileged_Time', 'Percent_DPC_Time', 'Percent_Interrupt_Time']) AS field,
        unnest([Percent_User_Time, Percent_Privileged_Time, Percent_DPC_Time, Percent_Interrupt_Time]) AS value
    FROM (SELECT 1) LEFT JOIN win_cpu ON true
    UNION ALL
    SELECT 'win_disk' AS measurement, time,
        unnest(['Free_Megabytes', 'Percent_Free_Space', 'Current_Disk_Queue_Length']) AS field,
        unnest([Free_Megabytes::DOUBLE, Percent_Free_Space, Current_Disk_Queue_Length::DOUBLE]) AS value
    FROM (SELECT 1) LEFT JOIN win_disk ON true
    UNION ALL
    SELECT 'win_mem' AS measurement, time,
        unnest(['Available_Bytes', 'Standby_Cache_Bytes', 'Pages_persec']) AS field,
        unnest([Available_Bytes::DOUBLE, Standby_Cache_Bytes::DOUBLE, Pages_persec]) AS value
    FROM (SELECT 1) LEFT JOIN win_mem ON true
    UNION ALL
    SELECT 'win_net' AS measurement, time,
        unnest(['bytes_recv', 'bytes_sent', 'queue_length']) AS field,
        unnest([bytes_recv::DOUBLE, bytes_sent::DOUBLE, queue_length::DOUBLE]) AS value
    FROM (SELECT 1) LEFT JOIN win_net ON true
    UNION ALL
    SELECT 'win_pagefile' AS measurement, time,
        unnest(['Percent_Usage', 'Percent_Usage_Peak']) AS field,
        unnest([Percent_Usage, Percent_Usage_Peak]) AS value
    FROM (SELECT 1) LEFT JOIN win_pagefile ON true
    UNION ALL
    SELECT 'win_process' AS measurement, time,
        unnest(['Percent_Processor_Time', 'Working_Set', 'Thread_Count']) AS field,
        unnest([Percent_Processor_Time, Working_Set::DOUBLE, Thread_Count::DOUBLE]) AS value
    FROM (SELECT 1) LEFT JOIN win_process ON true
    UNION ALL
    SELECT 'site_probe' AS measurement, time,
        unnest(['rtt_ms', 'packets_lost']) AS field,
        unnest([rtt_ms::DOUBLE, packets_lost::DOUBLE]) AS value
    FROM (SELECT 1) LEFT JOIN site_probe ON true
)
SELECT measurement, field,
    count(time) FILTER (NOT isnan(value)) AS value_rows,
    count(time) FILTER (value IS NULL) AS null_rows,
    count(time) FILTER (isnan(value)) AS nan_rows,
    min(value) FILTER (NOT isnan(value)) AS min_value,
    max(value) FILTER (NOT isnan(value)) AS max_value,
    min(time) FILTER (NOT isnan(value)) AS first_time,
    max(time) FILTER (NOT isnan(value)) AS last_time
FROM samples GROUP BY ALL
