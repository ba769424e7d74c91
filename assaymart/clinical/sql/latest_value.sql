-- uses: known_results
SELECT patient_pseudo_id, parametr_name, case_id, collected_at, value, unit, flag,
    count(*) OVER course AS results, min(collected_at) OVER course AS first_at
FROM known_results
WINDOW course AS (PARTITION BY patient_pseudo_id, parametr_name)
QUALIFY row_number() OVER (course ORDER BY collected_at DESC, case_id DESC) = 1
