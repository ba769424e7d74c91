-- uses: case_headers
WITH expected AS (
    SELECT assay_id, parametr_name
    FROM panel_entries e
    GROUP BY assay_id, parametr_name
    HAVING count(*) >= 0.9 * (SELECT count(*) FROM case_headers c WHERE c.assay_id = e.assay_id)
)
SELECT case_id, parametr_name, assay_id, if(measurecontext_id IS NULL, 'absent', 'null_value') AS problem
FROM case_headers
JOIN expected USING (assay_id)
LEFT JOIN panel_entries USING (case_id, assay_id, parametr_name)
WHERE value IS NULL
