-- uses: order_map_by_run, lines_by_run, values_by_run
-- The stored measurements after each run, with the runs that inserted and last changed them.
WITH offered AS (
    SELECT l.run AS offered_in, l.run_at AS offered_at, m.id AS measurecontext_id,
        {
            orderline_id: l.id, order_id: l.order_id, measureparameter_id: m.measureparameter_id, assay_id: l.assay_id,
            assay_name: assay.name, assay_standardcode: assay.standardcode, parametr_name: p.name
        } AS frozen,
        {
            patient_pseudo_id: owner.patient_pseudo_id, value: m.numericvalue,
            unit: (SELECT name FROM lab_measuringunits WHERE id = ifnull(m.measuringunit_id, p.measuringunit_id)),
            ref_min: m.normalminvalue, ref_max: m.normalmaxvalue, flag: if(m.lessflag, 'L', if(m.moreflag, 'H', NULL)),
            resultrefcharstatus_raw: m.resultrefcharstatus, was_entered_manually: m.wasenteredmanually,
            method_id: m.method_id, method_name: way.name, analyser_id: way.analyser_id,
            analyser_name: (SELECT name FROM lab_analyser WHERE id = way.analyser_id),
            collected_at: ifnull(o.registrationtimestamp, o.creationtimestamp)
        } AS mutable
    FROM lines_by_run l
    JOIN orders_by_run o ON o.run = l.run AND o.id = l.order_id AND NOT o.deleted
    JOIN lab_assay assay ON assay.id = l.assay_id
    JOIN values_by_run m ON m.run = l.run AND m.measureorderline_id = l.id AND NOT ifnull(m.deleted, false)
    LEFT JOIN order_map_by_run owner ON owner.run = l.run AND owner.order_id = l.order_id
    LEFT JOIN lab_measureparameter p ON p.id = m.measureparameter_id
    LEFT JOIN lab_method way ON way.id = m.method_id
    WHERE NOT l.deleted AND ifnull(techvalidated_at, completiontimestamp) > l.facts_since
        AND ifnull(techvalidated_at, completiontimestamp) <= l.run_at
), changes AS (
    FROM offered QUALIFY mutable IS DISTINCT FROM lag(mutable) OVER (PARTITION BY measurecontext_id ORDER BY offered_in)
), states AS (
    SELECT run, min(offered_in) AS inserted_in, max(offered_in) AS changed_in, max(offered_at) AS updated_at,
        measurecontext_id, arg_min(frozen, offered_in) AS frozen, arg_max(mutable, offered_in) AS mutable
    FROM runs JOIN changes ON offered_in <= run
    GROUP BY ALL
)
SELECT * EXCLUDE (frozen, mutable), unnest(frozen), unnest(mutable) FROM states
