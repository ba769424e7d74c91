-- uses: known_results
WITH linked AS (
    SELECT *, max({moment: collected_at, case_id: case_id, value: value}) OVER (
        PARTITION BY patient_pseudo_id, parametr_name, unit ORDER BY collected_at
        RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING
    ) AS earlier,
    (value::DECIMAL(30, 6) * 1000000)::HUGEINT AS c
    FROM known_results
)
SELECT case_id, parametr_name, unit, value, earlier.case_id AS previous_case_id, earlier.value AS previous_value,
    date_sub('hour', earlier.moment, collected_at) AS gap_hours,
    (sign(c - p) * sign(p) * ((2000 * abs(c - p) + abs(p)) // nullif(2 * abs(p), 0)) * 0.1)::DECIMAL(25, 1) AS delta_pct
FROM (SELECT *, (earlier.value::DECIMAL(30, 6) * 1000000)::HUGEINT AS p FROM linked)
WHERE p IS NOT NULL
