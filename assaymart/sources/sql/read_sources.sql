WITH cells AS (
    SELECT 'lab_orders' AS table_name, to_json(t) AS record FROM lab_orders t
    UNION ALL SELECT 'lab_orderline', to_json(t) FROM lab_orderline t
    UNION ALL SELECT 'lab_measurecontext', to_json(t) FROM lab_measurecontext t
    UNION ALL SELECT 'lab_assay', to_json(t) FROM lab_assay t
    UNION ALL SELECT 'lab_measureparameter', to_json(t) FROM lab_measureparameter t
    UNION ALL SELECT 'lab_measuringunits', to_json(t) FROM lab_measuringunits t
    UNION ALL SELECT 'lab_method', to_json(t) FROM lab_method t
    UNION ALL SELECT 'lab_analyser', to_json(t) FROM lab_analyser t
    UNION ALL SELECT 'pseudonymization_config', to_json(t) FROM pseudonymization_config t
)
SELECT table_name, column_name, count(record) AS row_count, count(record) - count(record ->> column_name) AS null_count,
    count(*) FILTER (trim(record ->> column_name, ' ') = '') AS blank_count
FROM information_schema.columns LEFT JOIN cells USING (table_name)
WHERE regexp_full_match(table_name, 'lab_[a-z]+|pseudonymization_config')
GROUP BY ALL
