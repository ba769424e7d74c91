-- uses: known_results
SELECT case_id, parametr_name, value, count(*) OVER baseline AS baseline_results,
    avg(value) OVER baseline AS baseline_mean, min(value) OVER baseline AS baseline_min,
    max(value) OVER baseline AS baseline_max, value NOT BETWEEN baseline_min AND baseline_max AS is_outside
FROM known_results
WINDOW baseline AS (
    PARTITION BY patient_pseudo_id, parametr_name, unit ORDER BY collected_at
    RANGE BETWEEN INTERVAL 2160 HOURS PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING
)
QUALIFY baseline_results >= 3
