-- uses: case_headers
SELECT order_id, patient_pseudo_id AS old_pseudo_id, 'p_' || sha256(identity_key || salt || '-2')[:12] AS new_pseudo_id,
    (SELECT count(*) FROM load_measurements m WHERE m.order_id = o.order_id) AS measurements,
    (SELECT count(*) FROM case_headers c WHERE c.order_id = o.order_id) AS cases
FROM identified_orders o
