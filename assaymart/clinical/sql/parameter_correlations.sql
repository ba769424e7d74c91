-- uses: panel_entries
WITH kept AS (
    SELECT order_id, parametr_name, arg_max(value, case_id) AS value
    FROM panel_entries WHERE value IS NOT NULL GROUP BY ALL
), ranked AS (
    SELECT a.parametr_name AS parameter_a, b.parametr_name AS parameter_b,
        (rank() OVER by_a + count(*) OVER by_a) / 2 AS rank_a, (rank() OVER by_b + count(*) OVER by_b) / 2 AS rank_b
    FROM kept a JOIN kept b ON a.order_id = b.order_id AND a.parametr_name < b.parametr_name
    WINDOW by_a AS (PARTITION BY a.parametr_name, b.parametr_name ORDER BY a.value),
        by_b AS (PARTITION BY a.parametr_name, b.parametr_name ORDER BY b.value)
)
SELECT parameter_a, parameter_b, count(*) AS order_count,
    if(min(rank_a) < max(rank_a) AND min(rank_b) < max(rank_b), corr(rank_a, rank_b), NULL) AS correlation
FROM ranked
GROUP BY ALL
HAVING count(*) >= 30
