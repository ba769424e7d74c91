-- uses: identified_orders
WITH lengths AS (
    SELECT unnest([4, 6, 8, 10, 12, 16]) AS digits
), holders AS (
    SELECT digits, count(DISTINCT natural_key_hash) AS people, count(*) AS order_count
    FROM lengths, identified_orders
    GROUP BY digits, left(salted_hash, digits)
)
SELECT digits, ifnull(sum(people), 0)::BIGINT AS patients, count(people) AS pseudonyms,
    count(*) FILTER (people > 1) AS shared_pseudonyms,
    ifnull(sum(people) FILTER (people > 1), 0)::BIGINT AS affected_patients,
    ifnull(sum(order_count) FILTER (people > 1), 0)::BIGINT AS affected_orders
FROM lengths LEFT JOIN holders USING (digits)
GROUP BY ALL
