-- uses: identified_orders
SELECT
    natural_key_hash, patient_pseudo_id, list_sort(list(order_id)) AS order_ids, birthdate,
    first(sex ORDER BY votes DESC, sex)::VARCHAR AS sex_normalized,
    count(*) AS orders_matched_count, count(*) > 15 AS needs_manual_review
FROM (SELECT *, count(sex) OVER (PARTITION BY natural_key_hash, sex) AS votes FROM identified_orders)
GROUP BY ALL
