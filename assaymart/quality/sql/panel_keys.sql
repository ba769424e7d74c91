-- uses: panel_entries
SELECT assay_standardcode, parametr_name, unit, count(*) AS entries, count(*) - count(value) AS null_values,
    min(value) AS min_value, max(value) AS max_value,
    count(DISTINCT unit) OVER (PARTITION BY parametr_name) AS units_of_parameter
FROM panel_entries
GROUP BY assay_standardcode, parametr_name, unit
