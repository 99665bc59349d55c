-- Table expressions that parse the log into `writes`, `points` and `point_fields`.
-- A name is a run of escape pairs and of characters that don't end it.
grammar AS (
    SELECT '(?:\\[^\n\r]|[^\\, =\n\r])+' AS name,
        '"(?:\\[^\n\r]|[^"\\\n\r])*"' AS string,
        format('{0}=(?:{1}|-?\d+i|\d+u|-?\d+(?:\.\d+)?(?:[eE][+-]?\d+)?|[tT][rR][uU][eE]|[fF][aA][lL][sS][eE]|[tTfF])',
            name, string) AS field,
        format('^({0})((?:,{0}={0})*) ({1}(?:,{1})*)(?: (\d+))?$', name, field) AS line_pattern,
        format(',({0})=({0})', name) AS tag_pattern,
        format(',({0})=({1}|[^,]+)', name, string) AS field_pattern
),
sections AS (
    SELECT log.*, tag_pattern, field_pattern,
        regexp_extract_all(line, line_pattern, 1)[1] AS head,
        regexp_extract_all(line, line_pattern, 2)[1] AS tag_text,
        ',' || regexp_extract_all(line, line_pattern, 3)[1] AS field_text,
        nullif(regexp_extract_all(line, line_pattern, 4)[1], '') AS stamp
    FROM (SELECT DISTINCT ON (write_id) * FROM write_log) AS log, grammar
),
tokens AS (
    SELECT write_id, received_at, bucket_name, stamp,
        regexp_replace(head, '\\([\\, =])', '\1', 'g') AS measurement,
        [regexp_replace(t, '\\([\\, =])', '\1', 'g')
            FOR t IN regexp_extract_all(tag_text, tag_pattern, 1)] AS tag_names,
        [regexp_replace(t, '\\([\\, =])', '\1', 'g')
            FOR t IN regexp_extract_all(tag_text, tag_pattern, 2)] AS tag_values,
        [regexp_replace(t, '\\([\\, =])', '\1', 'g')
            FOR t IN regexp_extract_all(field_text, field_pattern, 1)] AS names,
        regexp_extract_all(field_text, field_pattern, 2) AS texts
    FROM sections
),
all_fields AS (
    SELECT write_id, field,
        CASE
            WHEN text LIKE '"%' THEN 'string'
            WHEN lower(text) IN ('true', 'false', 't', 'f') THEN 'boolean'
            WHEN text LIKE '%i' THEN 'integer'
            WHEN text LIKE '%u' THEN 'unsigned'
            ELSE 'float' END AS kind,
        CASE kind WHEN 'float' THEN TRY_CAST(text AS DOUBLE) END AS float_value,
        CASE kind
            WHEN 'integer' THEN TRY_CAST(text[:-2] AS BIGINT)::DECIMAL(20, 0)
            WHEN 'unsigned' THEN TRY_CAST(text[:-2] AS UBIGINT)::DECIMAL(20, 0) END AS whole_value,
        CASE kind WHEN 'boolean' THEN lower(text) LIKE 't%' END AS bool_value,
        CASE kind WHEN 'string' THEN regexp_replace(text[2:-2], '\\(["\\])', '\1', 'g') END AS text_value
    FROM (SELECT write_id, unnest(names) AS field, unnest(texts) AS text FROM tokens)
),
writes AS (
    SELECT *,
        coalesce(TRY_CAST(stamp AS BIGINT), epoch_ns(received_at)) AS time_ns,
        tag_values[list_position(tag_names, 'host')] AS host,
        measurement IS NOT NULL
            AND list_unique(tag_names || names) = len(tag_names || names)
            AND (stamp IS NULL OR TRY_CAST(stamp AS BIGINT) IS NOT NULL)
            AND write_id NOT IN (
                SELECT write_id FROM all_fields
                WHERE kind = 'float' AND isfinite(float_value) IS NOT TRUE
                    OR kind IN ('integer', 'unsigned') AND whole_value IS NULL
            ) AS well_formed
    FROM tokens
),
points AS (SELECT * FROM writes WHERE well_formed),
point_fields AS (SELECT * FROM points JOIN all_fields USING (write_id))
