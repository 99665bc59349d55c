WITH {{parsed_writes}}
SELECT bucket_name, if(well_formed, measurement, NULL) AS measurement,
    CASE
        WHEN NOT well_formed THEN 'malformed'
        WHEN time_ns <= epoch_ns(received_at - INTERVAL 29 DAY) THEN 'expired'
        ELSE 'stored' END AS outcome,
    count(*) AS writes, sum(if(well_formed, len(names), 0))::BIGINT AS field_values, max(received_at) AS last_received
FROM writes GROUP BY 1, 2, 3
