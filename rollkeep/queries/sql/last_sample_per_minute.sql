SELECT * FROM win_cpu WHERE host IS NOT NULL
QUALIFY rank() OVER (PARTITION BY host, date_trunc('minute', time) ORDER BY time DESC) = 1
