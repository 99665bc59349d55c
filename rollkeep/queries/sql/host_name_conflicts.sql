WITH points AS (
    SELECT host, instance, time, count(*) AS versions
    FROM (SELECT DISTINCT * FROM win_cpu WHERE host IS NOT NULL) GROUP BY ALL
),
names AS (
    SELECT host, count(*) AS points, count(*) FILTER (versions > 1) AS contested_points, max(versions) AS most_versions
    FROM points GROUP BY host
)
SELECT *, contested_points >= 0.05::DOUBLE * points AS shared,
    count(*) OVER (PARTITION BY lower(trim(host, ' '))) AS spellings
FROM names
