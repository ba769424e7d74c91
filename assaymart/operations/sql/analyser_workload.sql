-- uses: routine_measurements
SELECT *, measurements / sum(measurements) OVER (PARTITION BY collection_month) AS month_share
FROM (
    SELECT analyser_id, date_trunc('month', collected_at)::DATE AS collection_month, analyser_name,
        count(*) AS measurements, count(DISTINCT orderline_id) AS line_count,
        count(*) FILTER (was_entered_manually) AS manual_entries, count(*) - count(value) AS empty_values,
        count(flag) AS flagged
    FROM routine_measurements
    GROUP BY ALL
)
