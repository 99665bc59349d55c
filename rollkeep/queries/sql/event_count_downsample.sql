SELECT host, time_bucket(INTERVAL 10 MINUTE, time) AS time, count(*) AS entries,
    count(*) FILTER (lower(trim(severity, ' ')) IN ('error', 'critical')) AS errors,
    count(*) FILTER (lower(trim(severity, ' ')) = 'warning') AS warnings,
    count(DISTINCT provider) AS providers
FROM (SELECT DISTINCT * FROM win_eventlog WHERE host IS NOT NULL AND time > TIMESTAMP '2024-01-02')
GROUP BY ALL
