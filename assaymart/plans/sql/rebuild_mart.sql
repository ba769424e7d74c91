-- uses: merge_patients, merge_order_map, merge_measurements, merge_cases, merge_history, load_cases, load_history
WITH fresh_panels AS (
    SELECT case_id AS prior_case_id, list_sort(list({
        parametr_name: parametr_name, value: value, unit: unit, method: method, analyzer: analyzer,
        ref_min: ref_min, ref_max: ref_max, flag: flag
    })) AS panel
    FROM load_cases
    GROUP BY ALL
), kept(mart_table, row_key, content) AS (
    SELECT 'dim_patient', natural_key_hash, to_json(t) FROM (SELECT * EXCLUDE (updated_at) FROM merge_patients) t
    UNION ALL
    SELECT 'patient_order_map', order_id, to_json(patient_pseudo_id) FROM merge_order_map
    UNION ALL
    SELECT 'fact_measurement_raw', measurecontext_id, to_json(t)
    FROM (SELECT * EXCLUDE (updated_at) FROM merge_measurements) t
    UNION ALL
    SELECT 'fact_cbc_case', case_id, to_json(t) FROM (SELECT * EXCLUDE (updated_at) FROM merge_cases) t
    UNION ALL
    SELECT 'fact_patient_history', case_id, to_json((delta_key, delta_pct)) FROM merge_history
    UNION ALL
    SELECT 'fact_patient_history', case_id, to_json(history) FROM histories_by_run WHERE run = 3 AND history IS NOT NULL
), fresh(mart_table, row_key, content) AS (
    SELECT 'dim_patient', natural_key_hash, to_json(t) FROM load_patients t
    UNION ALL
    SELECT 'patient_order_map', order_id, to_json(patient_pseudo_id) FROM load_order_map
    UNION ALL
    SELECT 'fact_measurement_raw', measurecontext_id, to_json(t) FROM load_measurements t
    UNION ALL
    SELECT 'fact_cbc_case', case_id, to_json(t) FROM load_cases t
    UNION ALL
    SELECT 'fact_patient_history', case_id, to_json((delta_key, delta_pct)) FROM load_history
    UNION ALL
    SELECT 'fact_patient_history', case_id,
        to_json(list({collected_at: prior_collected_at, panel: panel} ORDER BY prior_rank))
    FROM case_priors JOIN fresh_panels USING (prior_case_id)
    GROUP BY case_id
)
SELECT mart_table, row_key, if(was IS NULL, 'missing', if(should_be IS NULL, 'extra', 'different')) AS drift
FROM (SELECT mart_table, row_key, list_sort(list(content::VARCHAR)) AS was FROM kept GROUP BY ALL)
FULL JOIN (SELECT mart_table, row_key, list_sort(list(content::VARCHAR)) AS should_be FROM fresh GROUP BY ALL)
    USING (mart_table, row_key)
WHERE was IS DISTINCT FROM should_be
