-- uses: panel_entries
SELECT case_id, patient_pseudo_id, collected_at, age_years, sex,
    max(value) FILTER (parametr_name = 'WBC') AS wbc, max(value) FILTER (parametr_name = 'RBC') AS rbc,
    max(value) FILTER (parametr_name = 'HGB') AS hgb, max(value) FILTER (parametr_name = 'HCT') AS hct,
    max(value) FILTER (parametr_name = 'MCV') AS mcv, max(value) FILTER (parametr_name = 'MCH') AS mch,
    max(value) FILTER (parametr_name = 'MCHC') AS mchc, max(value) FILTER (parametr_name = 'PLT') AS plt,
    count(*) FILTER (flag = 'L')::INT AS low_flags, count(*) FILTER (flag = 'H')::INT AS high_flags
FROM panel_entries
WHERE assay_standardcode = 'CBC'
GROUP BY ALL
