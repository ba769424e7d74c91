-- uses: hourly_runs AS runs, measurements_by_run, measurement_rejections
SELECT measurecontext_id, m.orderline_id, patient_pseudo_id, parametr_name, value, updated_at, reason
FROM measurements_by_run m JOIN measurement_rejections USING (measurecontext_id)
WHERE run = 1
