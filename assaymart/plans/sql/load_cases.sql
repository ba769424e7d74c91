-- uses: panel_entries
SELECT case_id, parametr_name, order_id, orderline_id, patient_pseudo_id, collected_at, age_years, sex, assay_name,
    assay_standardcode, value, unit, method_name AS method, analyser_name AS analyzer, ref_min, ref_max, flag
FROM panel_entries
