WITH recent AS (
    SELECT * FROM site_probe WHERE site IS NOT NULL AND url IS NOT NULL
    QUALIFY time = max(time) OVER (PARTITION BY site, url, date_trunc('minute', time))
        AND time > TIMESTAMP '2024-01-02'
),
means AS (
    SELECT site, url, date_trunc('hour', time) AS time,
        avg(rtt_ms) FILTER (NOT isnan(rtt_ms)) AS rtt_ms,
        avg(packets_lost) AS packets_lost
    FROM recent GROUP BY ALL
)
SELECT * FROM means WHERE rtt_ms IS NOT NULL OR packets_lost IS NOT NULL
