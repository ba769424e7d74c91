-- uses: case_headers
-- Each case with each of its five latest strictly earlier cases.
SELECT c.case_id,
    row_number() OVER (PARTITION BY c.case_id ORDER BY p.collected_at DESC, p.case_id DESC)::INT AS prior_rank,
    p.case_id AS prior_case_id, p.collected_at AS prior_collected_at, p.assay_name AS prior_assay_name,
    p.panel_size AS prior_entries
FROM case_headers c
JOIN case_headers p ON p.patient_pseudo_id = c.patient_pseudo_id AND p.collected_at < c.collected_at
QUALIFY prior_rank <= 5
