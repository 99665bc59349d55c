WITH readings AS (
    SELECT host, service_name, time, max(state) AS state
    FROM win_services WHERE host IS NOT NULL AND service_name IS NOT NULL AND state IS NOT NULL GROUP BY ALL
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY host, service_name ORDER BY time)
        - row_number() OVER (PARTITION BY host, service_name, state ORDER BY time) AS run
    FROM readings
),
runs AS (
    SELECT host, service_name, state, min(time) AS first_time, max(time) AS last_time, count(*) AS readings
    FROM numbered GROUP BY host, service_name, state, run
)
SELECT host, service_name, first_time, state, last_time,
    lead(first_time) OVER (PARTITION BY host, service_name ORDER BY first_time) AS next_time, readings
FROM runs
