-- uses: measurements_by_run
SELECT measurecontext_id, orderline_id, order_id, patient_pseudo_id, measureparameter_id, assay_id, assay_name,
    assay_standardcode, parametr_name, value, unit, ref_min, ref_max, flag, resultrefcharstatus_raw,
    was_entered_manually, method_id, method_name, analyser_id, analyser_name, collected_at, updated_at
FROM measurements_by_run
WHERE run = 3
