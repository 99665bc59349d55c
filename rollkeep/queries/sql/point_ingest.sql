WITH {{parsed_writes}}
SELECT write_id, bucket_name, measurement,
    [pair[1] || '=' || pair[2] FOR pair IN list_sort(list_zip(tag_names, tag_values))] AS tags,
    time_ns, field, kind, float_value, whole_value, bool_value, text_value
FROM point_fields
