WITH instants AS (
    SELECT DISTINCT host, instance, time, time_bucket(INTERVAL 10 MINUTE, time) AS bin
    FROM win_cpu WHERE host IS NOT NULL
),
pauses AS (
    SELECT *, epoch_us(time) - epoch_us(lag(time) OVER (PARTITION BY host, instance, bin ORDER BY time)) AS micros
    FROM instants QUALIFY micros IS NOT NULL
),
bins AS (
    SELECT host, round(sum(micros) / (count(*) * 1000000))::INTEGER AS interval_seconds
    FROM pauses GROUP BY host, instance, bin
),
votes AS (SELECT host, interval_seconds, count(*) AS votes FROM bins GROUP BY ALL)
SELECT host, first(interval_seconds ORDER BY votes DESC, interval_seconds) AS interval_seconds,
    sum(votes)::BIGINT AS bins, max(votes) / sum(votes) AS steady_share
FROM votes GROUP BY host
