WITH recent AS (
    SELECT * FROM win_mem WHERE host IS NOT NULL
    QUALIFY time = max(time) OVER (PARTITION BY host, date_trunc('minute', time))
        AND time > TIMESTAMP '2024-01-02'
),
means AS (
    SELECT host, time_bucket(INTERVAL 10 MINUTE, time) AS time,
        avg(Available_Bytes) AS Available_Bytes,
        avg(Standby_Cache_Bytes) AS Standby_Cache_Bytes,
        avg(Pages_persec) FILTER (NOT isnan(Pages_persec)) AS Pages_persec,
        avg(low_memory::DOUBLE) AS low_memory
    FROM recent GROUP BY ALL
)
SELECT * FROM means WHERE COLUMNS(*) IS NOT NULL
