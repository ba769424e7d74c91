-- uses: identified_orders
WITH voted AS (
    SELECT *, count(sex) OVER (PARTITION BY natural_key_hash, sex) AS votes FROM identified_orders
)
SELECT natural_key_hash, count(*) AS orders_matched_count, count(DISTINCT sex)::INT AS sex_codes,
    count(DISTINCT sex) FILTER (votes = most_votes) > 1 AS sex_tied,
    count(*) FILTER (collected_at::DATE < birthdate) AS unborn_orders,
    count(*) FILTER (year(age(collected_at, birthdate::TIMESTAMP)) > 120) AS overage_orders
FROM (SELECT *, max(votes) OVER (PARTITION BY natural_key_hash) AS most_votes FROM voted)
GROUP BY ALL
HAVING sex_codes > 1 OR unborn_orders + overage_orders > 0
