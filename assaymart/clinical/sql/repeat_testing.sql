-- uses: case_headers
SELECT case_id, patient_pseudo_id, assay_standardcode, lag(case_id) OVER tests AS previous_case_id,
    date_sub('minute', lag(collected_at) OVER tests, collected_at) AS gap_minutes,
    order_id = lag(order_id) OVER tests AS same_order, lag(flagged) OVER tests = 0 AS previous_normal
FROM case_headers
WHERE COLUMNS(['patient_pseudo_id', 'collected_at', 'assay_standardcode']) IS NOT NULL
WINDOW tests AS (PARTITION BY patient_pseudo_id, assay_standardcode ORDER BY collected_at, case_id)
QUALIFY collected_at <= lag(collected_at) OVER tests + INTERVAL 72 HOURS
