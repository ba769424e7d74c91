-- uses: known_results
SELECT patient_pseudo_id, parametr_name, unit, count(*) AS results, min(collected_at) AS first_at,
    max(collected_at) AS last_at, avg(value) AS mean_value,
    regr_slope(value, date_sub('microsecond', TIMESTAMP '2026-01-01', collected_at) / 86400e6) AS slope_per_day
FROM known_results
GROUP BY ALL
HAVING count(DISTINCT collected_at::DATE) >= 3
