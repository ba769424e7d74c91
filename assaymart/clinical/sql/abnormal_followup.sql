-- uses: known_results
SELECT r.case_id, r.parametr_name, r.flag, t.case_id AS retest_case_id, t.value AS retest_value,
    date_sub('hour', r.collected_at, t.collected_at) AS gap_hours,
    CASE
        WHEN t.case_id IS NULL THEN 'not_retested'
        WHEN t.flag IS NULL THEN 'normalised'
        WHEN t.flag = r.flag THEN 'persisting'
        ELSE 'reversed'
    END AS outcome
FROM known_results r
LEFT JOIN known_results t ON t.patient_pseudo_id = r.patient_pseudo_id AND t.parametr_name = r.parametr_name
    AND t.collected_at > r.collected_at AND t.collected_at <= r.collected_at + INTERVAL 720 HOURS
WHERE r.flag IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY r.case_id, r.parametr_name ORDER BY t.collected_at, t.case_id) = 1
