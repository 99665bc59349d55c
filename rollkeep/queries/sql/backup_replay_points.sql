WITH thinned AS (
    SELECT * FROM win_net WHERE host IS NOT NULL
    QUALIFY time = max(time) OVER (PARTITION BY host, date_trunc('minute', time))
),
parts AS (
    SELECT host, time,
        concat(
            'win_net',
            ',host=' || regexp_replace(nullif(host, ''), '([\\, =])', '\\\1', 'g'),
            ',interface=' || regexp_replace(nullif(interface, ''), '([\\, =])', '\\\1', 'g')
        ) AS series,
        concat_ws(',',
            'bytes_recv=' || if(bytes_recv BETWEEN 0 AND 18446744073709551615, bytes_recv, NULL) || 'u',
            'bytes_sent=' || if(bytes_sent BETWEEN 0 AND 18446744073709551615, bytes_sent, NULL) || 'u',
            'queue_length=' || queue_length || 'i'
        ) AS fields
    FROM thinned
)
SELECT host, time,
    replace(replace(concat_ws(' ', series, fields, epoch_ns(time)), chr(10), '\n'), chr(13), '\r') AS line
FROM parts WHERE fields <> ''
