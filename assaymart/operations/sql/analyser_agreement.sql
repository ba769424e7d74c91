-- uses: routine_measurements
WITH kept AS (
    SELECT orderline_id, parametr_name, unit, analyser_id, arg_max(value, measurecontext_id) AS value
    FROM routine_measurements WHERE value IS NOT NULL GROUP BY ALL
)
SELECT a.parametr_name, a.unit, a.analyser_id AS analyser_a, b.analyser_id AS analyser_b, count(*) AS pairs,
    avg(b.value - a.value) AS mean_difference, median((b.value - a.value)::DOUBLE) AS median_difference,
    max(abs(b.value - a.value))::DOUBLE AS max_abs_difference
FROM kept a JOIN kept b USING (orderline_id, parametr_name)
WHERE a.unit IS NOT DISTINCT FROM b.unit AND a.analyser_id < b.analyser_id
GROUP BY ALL
