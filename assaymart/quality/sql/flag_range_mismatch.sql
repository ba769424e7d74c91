-- uses: load_measurements
SELECT measurecontext_id, parametr_name, value, ref_min, ref_max, flag,
    if(value < ref_min, 'L', if(value > ref_max, 'H', NULL)) AS expected_flag,
    CASE
        WHEN ref_min > ref_max THEN 'inverted_range'
        WHEN flag IS NOT DISTINCT FROM expected_flag THEN NULL
        WHEN flag IS NULL THEN 'missing_flag'
        WHEN expected_flag IS NULL THEN 'spurious_flag'
        ELSE 'opposite_flag'
    END AS problem
FROM load_measurements
WHERE value IS NOT NULL AND ifnull(ref_min, ref_max) IS NOT NULL AND problem IS NOT NULL
