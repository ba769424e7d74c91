-- uses: known_results
WITH numbered AS (
    SELECT *, lead(collected_at) OVER course AS next_at,
        row_number() OVER course - row_number() OVER flagged_alike AS spell
    FROM known_results
    WINDOW course AS (PARTITION BY patient_pseudo_id, parametr_name ORDER BY collected_at, case_id),
        flagged_alike AS (PARTITION BY patient_pseudo_id, parametr_name, flag ORDER BY collected_at, case_id)
)
SELECT first(case_id ORDER BY collected_at, case_id) AS first_case_id, parametr_name, patient_pseudo_id, flag,
    min(collected_at) AS started_at, max(collected_at) AS last_at, count(*) AS results,
    last(next_at ORDER BY collected_at, case_id) AS ended_at
FROM numbered
WHERE flag IS NOT NULL
GROUP BY patient_pseudo_id, parametr_name, flag, spell
HAVING count(*) > 1
