WITH {{parsed_writes}},
kept AS (
    SELECT * FROM point_fields
    WHERE measurement = 'cpu' AND host IS NOT NULL AND field = 'usage_user' AND kind = 'float'
    QUALIFY time_ns = max(time_ns) OVER (
        PARTITION BY bucket_name, host, date_trunc('minute', make_timestamp(time_ns // 1000))
    )
)
SELECT bucket_name, host, time_bucket(INTERVAL 10 MINUTE, make_timestamp(time_ns // 1000)) AS time,
    count(*) AS samples, avg(float_value) AS usage_user
FROM kept GROUP BY ALL
