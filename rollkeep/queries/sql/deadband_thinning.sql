WITH RECURSIVE readings AS (
    SELECT host, instance, time, max(Free_Megabytes) AS value,
        dense_rank() OVER (ORDER BY host, instance) AS series,
        row_number() OVER (PARTITION BY host, instance ORDER BY time) AS position
    FROM win_disk WHERE host IS NOT NULL AND Free_Megabytes IS NOT NULL GROUP BY host, instance, time
),
walk AS (
    SELECT series, position, 'first' AS reason, time AS kept_time, value AS kept_value FROM readings WHERE position = 1
    UNION ALL
    SELECT series, position, reason, if(reason IS NULL, kept_time, time), if(reason IS NULL, kept_value, value)
    FROM (
        SELECT readings.*, kept_time, kept_value, CASE
            WHEN abs(value::HUGEINT - kept_value) >= 64 THEN 'change'
            WHEN time >= kept_time + INTERVAL 1 HOUR THEN 'heartbeat' END AS reason
        FROM walk JOIN readings ON readings.series = walk.series AND readings.position = walk.position + 1
    )
)
SELECT host, instance, time, value AS Free_Megabytes, reason
FROM walk JOIN readings USING (series, position) WHERE reason IS NOT NULL
