WITH recent AS (
    SELECT * FROM win_cpu WHERE host IS NOT NULL
    QUALIFY time = max(time) OVER (PARTITION BY host, date_trunc('minute', time))
        AND time > TIMESTAMP '2024-01-02'
),
means AS (
    SELECT host, time_bucket(INTERVAL 10 MINUTE, time) AS time,
        avg(Percent_User_Time) FILTER (NOT isnan(Percent_User_Time)) AS Percent_User_Time,
        avg(Percent_Privileged_Time) FILTER (NOT isnan(Percent_Privileged_Time)) AS Percent_Privileged_Time,
        avg(Percent_DPC_Time) FILTER (NOT isnan(Percent_DPC_Time)) AS Percent_DPC_Time,
        avg(Percent_Interrupt_Time) FILTER (NOT isnan(Percent_Interrupt_Time)) AS Percent_Interrupt_Time
    FROM recent GROUP BY ALL
),
rollups AS (SELECT * FROM means WHERE COLUMNS(*) IS NOT NULL),
gaps AS (
    SELECT host, time + INTERVAL 10 MINUTE AS gap_start, lead(time) OVER (PARTITION BY host ORDER BY time) AS gap_end
    FROM rollups QUALIFY gap_end > gap_start
)
SELECT gaps.host, gap_start, gap_end,
    date_diff('minute', gap_start, gap_end) // 10 - count(time) AS empty_bins, count(time) AS incomplete_bins
FROM gaps LEFT JOIN means ON means.host = gaps.host AND time >= gap_start AND time < gap_end
GROUP BY 1, 2, 3
