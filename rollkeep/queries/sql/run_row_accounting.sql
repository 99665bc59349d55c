WITH stamps AS (
    SELECT 'win_cpu' AS measurement, host, time FROM win_cpu
    UNION ALL SELECT 'win_disk', host, time FROM win_disk
    UNION ALL SELECT 'win_eventlog', host, time FROM win_eventlog
    UNION ALL SELECT 'win_mem', host, time FROM win_mem
    UNION ALL SELECT 'win_net', host, time FROM win_net
    UNION ALL SELECT 'win_pagefile', host, time FROM win_pagefile
    UNION ALL SELECT 'win_process', host, time FROM win_process
    UNION ALL SELECT 'win_services', host, time FROM win_services
),
fates AS (
    SELECT measurement, time::DATE AS day, CASE
        WHEN host IS NULL THEN 'hostless'
        WHEN time < max(time) OVER (PARTITION BY measurement, host, date_trunc('minute', time)) THEN 'superseded'
        WHEN time <= TIMESTAMP '2024-01-02' THEN 'expired'
        ELSE 'retained' END AS fate
    FROM stamps
)
SELECT measurement, day, count(*) AS raw_rows,
    count(*) FILTER (fate = 'hostless') AS hostless_rows,
    count(*) FILTER (fate = 'superseded') AS superseded_rows,
    count(*) FILTER (fate = 'expired') AS expired_rows,
    count(*) FILTER (fate = 'retained') AS retained_rows
FROM fates GROUP BY ALL
