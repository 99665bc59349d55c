WITH marked AS (
    SELECT host, instance, date_trunc('minute', time) AS minute,
        time = max(time) OVER (PARTITION BY host, date_trunc('minute', time)) AS kept
    FROM win_disk WHERE host IS NOT NULL
)
SELECT host, instance, count(DISTINCT minute) AS minutes_reported,
    count(DISTINCT minute) - count(DISTINCT minute) FILTER (kept) AS minutes_lost,
    NOT bool_or(kept) AS never_archived
FROM marked GROUP BY ALL
