-- uses: routine_measurements
SELECT *, list_reduce(
    list(daily_median) OVER (PARTITION BY analyser_id, parametr_name, unit ORDER BY collection_date),
    lambda level, today: 0.8 * level + 0.2 * today
) AS smoothed
FROM (
    SELECT analyser_id, parametr_name, unit, collected_at::DATE AS collection_date, count(*) AS results,
        median(value::DOUBLE) AS daily_median
    FROM routine_measurements
    WHERE COLUMNS(['analyser_id', 'parametr_name', 'collected_at', 'value']) IS NOT NULL
    GROUP BY ALL
)
