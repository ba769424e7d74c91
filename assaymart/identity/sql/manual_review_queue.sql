-- uses: identified_orders
WITH counted AS (
    SELECT *, count(*) OVER (
        PARTITION BY natural_key_hash ORDER BY epoch_us(creationtimestamp)
        RANGE BETWEEN 86400 * 1000000::BIGINT - 1 PRECEDING AND CURRENT ROW
    ) AS orders_24h
    FROM identified_orders
)
SELECT natural_key_hash, patient_pseudo_id, count(*) AS orders_matched_count, min(creationtimestamp) AS first_order_at,
    max(creationtimestamp) AS last_order_at, count(DISTINCT creationtimestamp::DATE) AS order_days,
    max(orders_24h) AS peak_orders_24h, count(DISTINCT [firstname, lastname, middlename]) AS spellings,
    row_number() OVER (ORDER BY count(*) DESC, natural_key_hash) AS queue_position
FROM counted
GROUP BY natural_key_hash, patient_pseudo_id
HAVING count(*) > 15
