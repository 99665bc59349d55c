WITH samples AS (
    SELECT *, list_filter(
        [Percent_User_Time, Percent_Privileged_Time, Percent_DPC_Time, Percent_Interrupt_Time],
        lambda value: NOT isnan(value)
    ) AS known
    FROM win_cpu
)
SELECT * EXCLUDE (known), CASE
    WHEN host IS NULL OR host = '' THEN 'no_host'
    WHEN time > TIMESTAMP '2024-01-31' THEN 'future'
    WHEN len(known) = 0 THEN 'no_values'
    WHEN list_min(known) < 0 OR list_max(known) > 100 THEN 'out_of_range' END AS reason
FROM samples WHERE reason IS NOT NULL
