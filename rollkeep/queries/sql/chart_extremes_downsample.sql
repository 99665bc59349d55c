WITH readings AS (
    SELECT host, instance, time AS moment, max(Percent_User_Time) AS value
    FROM win_cpu WHERE host IS NOT NULL AND isfinite(Percent_User_Time) GROUP BY ALL
)
SELECT host, instance, time_bucket(INTERVAL 10 MINUTE, moment) AS time,
    min(moment) AS first_time, first(value ORDER BY moment) AS first_user,
    max(moment) AS last_time, last(value ORDER BY moment) AS last_user,
    first(moment ORDER BY value, moment) AS min_time, min(value) AS min_user,
    first(moment ORDER BY value DESC, moment) AS max_time, max(value) AS max_user
FROM readings GROUP BY ALL
