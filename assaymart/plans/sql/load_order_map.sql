-- uses: identified_orders
SELECT order_id, patient_pseudo_id FROM identified_orders
