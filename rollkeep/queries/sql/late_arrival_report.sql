WITH {{parsed_writes}},
delays AS (
    SELECT *, CASE WHEN stamp IS NOT NULL THEN epoch_us(received_at) - time_ns // 1000 END AS delay,
        600 * 1000000 AS ten_minutes, 29 * 86400 * 1000000::BIGINT AS horizon
    FROM points
)
SELECT bucket_name, measurement, received_at::DATE AS day, count(*) AS points,
    count(*) FILTER (delay IS NULL) AS unstamped,
    count(*) FILTER (delay < 0) AS early,
    count(*) FILTER (delay BETWEEN 0 AND ten_minutes) AS on_time,
    count(*) FILTER (delay > ten_minutes AND delay < horizon) AS late,
    count(*) FILTER (delay >= horizon) AS expired,
    max(delay // 1000000) FILTER (delay > ten_minutes AND delay < horizon) AS max_late_seconds
FROM delays GROUP BY 1, 2, 3
