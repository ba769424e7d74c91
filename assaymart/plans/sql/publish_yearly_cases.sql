-- uses: case_overview
SELECT year(collected_at)::INT AS collection_year, count(*) AS cases, count(DISTINCT patient_pseudo_id) AS patients,
    sum(panel_size)::BIGINT AS panel_entries, count(previous_at) AS with_history,
    count(*) FILTER (year(oldest_at) < year(collected_at)) AS with_earlier_year
FROM case_overview
GROUP BY ALL
