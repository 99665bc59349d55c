WITH recent AS (
    SELECT * FROM win_disk WHERE host IS NOT NULL
    QUALIFY time = max(time) OVER (PARTITION BY host, date_trunc('minute', time))
        AND time > TIMESTAMP '2024-01-02'
)
SELECT * FROM recent
