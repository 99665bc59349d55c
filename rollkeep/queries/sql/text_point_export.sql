WITH recent AS (
    SELECT * FROM win_eventlog WHERE host IS NOT NULL
    QUALIFY time = max(time) OVER (PARTITION BY host, date_trunc('minute', time))
        AND time > TIMESTAMP '2024-01-02'
),
parts AS (
    SELECT host, time,
        concat(
            'win_eventlog_mean_downsampled',
            ',host=' || regexp_replace(nullif(host, ''), '([\\, =])', '\\\1', 'g')
        ) AS series,
        concat_ws(',',
            'message="' || regexp_replace(message, '([\\"])', '\\\1', 'g') || '"',
            'provider="' || regexp_replace(provider, '([\\"])', '\\\1', 'g') || '"',
            'severity="' || regexp_replace(severity, '([\\"])', '\\\1', 'g') || '"'
        ) AS fields
    FROM recent
)
SELECT host, time,
    replace(replace(concat_ws(' ', series, fields, epoch_ns(time)), chr(10), '\n'), chr(13), '\r') AS line
FROM parts WHERE fields <> ''
