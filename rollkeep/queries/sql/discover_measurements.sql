SELECT DISTINCT table_name AS "Measurement"
FROM bucket_catalog
WHERE db_schema_name = 'iox' AND NOT contains(table_name, 'downsampled') AND NOT contains(table_name, 'win_proc')
