-- uses: load_order_map
SELECT
    m.id AS measurecontext_id, l.id AS orderline_id, l.order_id,
    (SELECT patient_pseudo_id FROM load_order_map WHERE order_id = l.order_id) AS patient_pseudo_id,
    m.measureparameter_id, l.assay_id, assay.name AS assay_name, assay.standardcode AS assay_standardcode,
    p.name AS parametr_name, m.numericvalue AS value,
    (SELECT name FROM lab_measuringunits WHERE id = ifnull(m.measuringunit_id, p.measuringunit_id)) AS unit,
    m.normalminvalue AS ref_min, m.normalmaxvalue AS ref_max, if(m.lessflag, 'L', if(m.moreflag, 'H', NULL)) AS flag,
    m.resultrefcharstatus AS resultrefcharstatus_raw, m.wasenteredmanually AS was_entered_manually,
    m.method_id, way.name AS method_name, way.analyser_id,
    (SELECT name FROM lab_analyser WHERE id = way.analyser_id) AS analyser_name,
    ifnull(o.registrationtimestamp, o.creationtimestamp) AS collected_at
FROM load_window
JOIN lab_orderline l ON NOT l.deleted
    AND ifnull(techvalidated_at, completiontimestamp) > after_time
    AND ifnull(techvalidated_at, completiontimestamp) <= until_time
JOIN lab_orders o ON o.id = l.order_id AND NOT o.deleted
JOIN lab_assay assay ON assay.id = l.assay_id
JOIN lab_measurecontext m ON m.measureorderline_id = l.id AND NOT ifnull(m.deleted, false)
LEFT JOIN lab_measureparameter p ON p.id = m.measureparameter_id
LEFT JOIN lab_method way ON way.id = m.method_id
