WITH recent AS (
    SELECT * FROM win_mem WHERE host IS NOT NULL
    QUALIFY time = max(time) OVER (PARTITION BY host, date_trunc('minute', time))
        AND time > TIMESTAMP '2024-01-02'
),
bins AS (
    SELECT host, time_bucket(INTERVAL 10 MINUTE, time) AS time,
        flatten([
            if(count(Available_Bytes) = 0, ['Available_Bytes'], []),
            if(count(Standby_Cache_Bytes) = 0, ['Standby_Cache_Bytes'], []),
            if(count(Pages_persec) FILTER (NOT isnan(Pages_persec)) = 0, ['Pages_persec'], []),
            if(count(low_memory::DOUBLE) = 0, ['low_memory'], [])
        ]) AS missing_fields,
        count(*) AS lost_rows
    FROM recent GROUP BY 1, 2
)
SELECT * FROM bins WHERE len(missing_fields) > 0
