WITH readings AS (
    SELECT host, time, max(Available_Bytes) AS value
    FROM win_mem WHERE host IS NOT NULL AND Available_Bytes IS NOT NULL GROUP BY ALL
),
holds AS (
    SELECT *, least(lead(time) OVER (PARTITION BY host ORDER BY time), time + INTERVAL 10 MINUTE) AS until,
        time_bucket(INTERVAL 10 MINUTE, time) AS own_bin
    FROM readings
),
pieces AS (
    SELECT host, bin, value, epoch_us(least(until, bin + INTERVAL 10 MINUTE)) - epoch_us(greatest(time, bin)) AS micros
    FROM (SELECT *, unnest([own_bin, own_bin + INTERVAL 10 MINUTE]) AS bin FROM holds)
)
SELECT host, bin AS time, sum(micros)::BIGINT AS covered_micros,
    sum(value::DOUBLE * micros) / sum(micros) AS Available_Bytes
FROM pieces WHERE micros > 0 GROUP BY ALL
