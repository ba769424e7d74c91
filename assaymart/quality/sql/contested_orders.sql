-- uses: merge_patients, merge_order_map, load_order_map
SELECT order_id, count(*)::INT AS claimants, kept.patient_pseudo_id AS mapped_pseudo_id,
    fresh.patient_pseudo_id AS current_pseudo_id,
    ifnull(kept.patient_pseudo_id <> fresh.patient_pseudo_id, true) AS misassigned
FROM (SELECT unnest(order_ids) AS order_id FROM merge_patients)
LEFT JOIN merge_order_map kept USING (order_id)
LEFT JOIN load_order_map fresh USING (order_id)
GROUP BY ALL
HAVING claimants > 1
