-- uses: load_patients
SELECT 'mart.' || name AS target_table,
    if(name = 'dim_patient', TIMESTAMP '2026-04-01', TIMESTAMP '2000-01-01') AS last_watermark,
    if(name = 'dim_patient', TIMESTAMP '2026-04-01', TIMESTAMP '2026-03-20') AS updated_at,
    last_watermark - INTERVAL 24 HOURS AS next_lower_bound,
    if(name = 'dim_patient', (SELECT count(*) FROM load_patients), 0) AS stored_rows
FROM unnest([
    'dim_patient', 'patient_order_map', 'fact_measurement_raw', 'fact_cbc_case', 'fact_patient_history',
    'fact_cbc_case_2026', 'fact_patient_history_2026'
]) AS targets(name)
