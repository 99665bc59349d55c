WITH readings AS (
    SELECT host, interface, time, max(bytes_recv) AS value
    FROM win_net WHERE host IS NOT NULL AND bytes_recv IS NOT NULL GROUP BY ALL
),
steps AS (SELECT *, lag(value) OVER (PARTITION BY host, interface ORDER BY time) AS previous FROM readings)
SELECT host, interface, time_bucket(INTERVAL 10 MINUTE, time) AS time,
    sum(CASE WHEN value < previous THEN value ELSE value - previous END)::DECIMAL(38, 0) AS bytes_received,
    count(*) AS readings,
    count(*) FILTER (value < previous) AS resets
FROM steps WHERE previous IS NOT NULL GROUP BY ALL
