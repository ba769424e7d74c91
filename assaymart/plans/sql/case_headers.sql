-- uses: panel_entries
-- One row per case.
SELECT case_id, order_id, patient_pseudo_id, collected_at, age_years, sex, assay_id, assay_name, assay_standardcode,
    count(*)::INT AS panel_size, count(flag)::INT AS flagged
FROM panel_entries
GROUP BY ALL
