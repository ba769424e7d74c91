-- uses: cases_by_run
SELECT case_id, parametr_name, order_id, case_id AS orderline_id, patient_pseudo_id, collected_at, age_years, sex,
    assay_name, assay_standardcode, value, unit, method, analyzer, ref_min, ref_max, flag, updated_at
FROM (SELECT *, unnest(panel, recursive := true) FROM cases_by_run WHERE run = 3)
