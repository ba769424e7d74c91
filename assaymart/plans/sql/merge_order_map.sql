-- uses: order_map_by_run
SELECT order_id, patient_pseudo_id,
    lag(patient_pseudo_id) OVER (PARTITION BY order_id ORDER BY run) AS previous_pseudo_id,
    CASE run WHEN inserted_in THEN 'inserted' WHEN changed_in THEN 'updated' ELSE 'unchanged' END AS action
FROM order_map_by_run
QUALIFY run = 3
