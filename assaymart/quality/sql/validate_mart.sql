-- uses: merge_patients, merge_order_map, merge_measurements
SELECT 'shared_pseudonym' AS check_name, patient_pseudo_id AS row_key, count(*) AS offenders
FROM merge_patients GROUP BY ALL HAVING offenders > 1
UNION ALL
SELECT 'mixed_line', orderline_id::VARCHAR,
    count(DISTINCT (order_id, patient_pseudo_id, collected_at, assay_name, assay_standardcode)) AS offenders
FROM merge_measurements GROUP BY ALL HAVING offenders > 1
UNION ALL
SELECT 'stale_patient', order_id::VARCHAR, count(*)
FROM merge_measurements m LEFT JOIN merge_order_map owner USING (order_id)
WHERE m.patient_pseudo_id IS DISTINCT FROM owner.patient_pseudo_id GROUP BY ALL
UNION ALL
SELECT 'unmapped_order', order_id::VARCHAR, count(*)
FROM merge_measurements ANTI JOIN merge_order_map USING (order_id) GROUP BY ALL
UNION ALL
SELECT 'orphan_patient', natural_key_hash, len(order_ids)
FROM merge_patients ANTI JOIN merge_order_map USING (patient_pseudo_id)
