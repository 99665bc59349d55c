WITH thinned AS (
    SELECT * FROM win_mem WHERE host IS NOT NULL
    QUALIFY time = max(time) OVER (PARTITION BY host, date_trunc('minute', time))
)
SELECT * FROM thinned
