WITH {{parsed_writes}},
uses AS (
    SELECT bucket_name, measurement, field AS column_name, kind, received_at, write_id FROM point_fields
    UNION ALL
    SELECT bucket_name, measurement, unnest(tag_names), 'tag', received_at, write_id FROM points
),
compared AS (
    SELECT *, first(kind) OVER in_order AS first_kind
    FROM uses WINDOW in_order AS (PARTITION BY bucket_name, measurement, column_name ORDER BY received_at, write_id)
)
SELECT bucket_name, measurement, column_name, first_kind AS kind, min(received_at) AS first_seen,
    count(*) AS writes, count(*) FILTER (compared.kind <> first_kind) AS conflicts
FROM compared GROUP BY 1, 2, 3, 4
