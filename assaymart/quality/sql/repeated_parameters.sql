-- uses: load_measurements
SELECT orderline_id, parametr_name, count(*) AS measurements, max(measurecontext_id) AS kept_id,
    last(value ORDER BY measurecontext_id) AS kept_value, first(value ORDER BY measurecontext_id) AS first_value,
    count(DISTINCT value) AS distinct_values, min(value) AS min_value, max(value) AS max_value
FROM load_measurements
WHERE parametr_name IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
