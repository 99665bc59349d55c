SELECT host, max(time) AS time FROM win_cpu GROUP BY host, date_trunc('minute', time)
