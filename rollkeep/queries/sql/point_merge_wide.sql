WITH {{parsed_writes}}
SELECT bucket_name, host, tag_values[list_position(tag_names, 'cpu')] AS cpu, time_ns,
    last(float_value ORDER BY received_at, write_id) FILTER (field = 'usage_user') AS usage_user,
    last(float_value ORDER BY received_at, write_id) FILTER (field = 'usage_system') AS usage_system,
    count(DISTINCT write_id) AS writes
FROM point_fields
WHERE measurement = 'cpu' AND kind = 'float' AND field IN ('usage_user', 'usage_system')
GROUP BY ALL
