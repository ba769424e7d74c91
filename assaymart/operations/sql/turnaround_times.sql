-- uses: ordered_lines
WITH months AS (
    SELECT assay_id, date_trunc('month', ready_at)::DATE AS ready_month, count(*) AS line_count,
        count(*) FILTER (ready_at < collected_at) AS negative_lines,
        list_sort(list(date_sub('minute', collected_at, ready_at)) FILTER (ready_at >= collected_at)) AS waits
    FROM ordered_lines
    WHERE ready_at IS NOT NULL AND collected_at IS NOT NULL
    GROUP BY ALL
)
SELECT assay_id, ready_month, name AS assay_name, line_count, negative_lines,
    waits[(len(waits) + 1) // 2] AS median_minutes, waits[(len(waits) * 9 + 9) // 10] AS p90_minutes,
    waits[-1] AS max_minutes
FROM months LEFT JOIN lab_assay ON id = assay_id
