WITH recent AS (
    SELECT * FROM win_net WHERE host IS NOT NULL
    QUALIFY time = max(time) OVER (PARTITION BY host, date_trunc('minute', time))
        AND time > TIMESTAMP '2024-01-02'
),
peaks AS (
    SELECT host, time_bucket(INTERVAL 10 MINUTE, time) AS time,
        max(bytes_recv) AS bytes_recv, max(bytes_sent) AS bytes_sent, max(queue_length) AS queue_length
    FROM recent GROUP BY ALL
)
SELECT * FROM peaks WHERE COLUMNS(*) IS NOT NULL
