WITH {{parsed_writes}},
kept AS (
    SELECT write_id FROM points
    WHERE host IS NOT NULL AND NOT contains(measurement, 'downsampled') AND NOT contains(measurement, 'win_proc')
    QUALIFY time_ns > epoch_ns(TIMESTAMP '2024-01-02') AND time_ns = max(time_ns) OVER (
        PARTITION BY bucket_name, measurement, host, date_trunc('minute', make_timestamp(time_ns // 1000))
    )
)
SELECT bucket_name, measurement || '_mean_downsampled' AS target, host,
    time_bucket(INTERVAL 10 MINUTE, make_timestamp(time_ns // 1000)) AS time, field,
    count(*) AS samples, avg(coalesce(float_value, whole_value::DOUBLE, bool_value::DOUBLE)) AS mean
FROM point_fields SEMI JOIN kept USING (write_id) WHERE kind <> 'string' GROUP BY ALL
