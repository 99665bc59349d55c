WITH {{parsed_writes}}
SELECT write_id, bucket_name, measurement, host, time_ns
FROM points WHERE host IS NOT NULL
QUALIFY time_ns = max(time_ns) OVER (
    PARTITION BY bucket_name, measurement, host, date_trunc('minute', make_timestamp(time_ns // 1000))
)
