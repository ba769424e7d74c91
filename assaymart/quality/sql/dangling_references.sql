WITH links(child_table, child_column, children, parents) AS (VALUES
    ('lab_orderline', 'order_id', array(SELECT order_id FROM lab_orderline), array(SELECT id FROM lab_orders)),
    ('lab_orderline', 'assay_id', array(SELECT assay_id FROM lab_orderline), array(SELECT id FROM lab_assay)),
    ('lab_measurecontext', 'measureorderline_id',
        array(SELECT measureorderline_id FROM lab_measurecontext), array(SELECT id FROM lab_orderline)),
    ('lab_measurecontext', 'measureparameter_id',
        array(SELECT measureparameter_id FROM lab_measurecontext), array(SELECT id FROM lab_measureparameter)),
    ('lab_measurecontext', 'method_id',
        array(SELECT method_id FROM lab_measurecontext), array(SELECT id FROM lab_method)),
    ('lab_measurecontext', 'measuringunit_id',
        array(SELECT measuringunit_id FROM lab_measurecontext), array(SELECT id FROM lab_measuringunits)),
    ('lab_measureparameter', 'measuringunit_id',
        array(SELECT measuringunit_id FROM lab_measureparameter), array(SELECT id FROM lab_measuringunits)),
    ('lab_method', 'analyser_id', array(SELECT analyser_id FROM lab_method), array(SELECT id FROM lab_analyser))
), matched AS (
    SELECT *, id IS NOT NULL AND is_parent IS NULL AS dangles
    FROM (SELECT child_table, child_column, unnest(children) AS id, true AS is_child FROM links)
    FULL JOIN (SELECT child_table, child_column, unnest(parents) AS id, true AS is_parent FROM links)
        USING (child_table, child_column, id)
)
SELECT child_table, child_column, count(is_child) AS child_rows, count(is_child) FILTER (id IS NULL) AS null_rows,
    count(*) FILTER (dangles) AS dangling_rows, count(DISTINCT id) FILTER (dangles) AS dangling_ids,
    count(is_parent) FILTER (is_child IS NULL) AS unused_parents
FROM (SELECT child_table, child_column FROM links) LEFT JOIN matched USING (child_table, child_column)
GROUP BY ALL
