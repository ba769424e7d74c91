-- uses: histories_by_run
SELECT case_id, patient_pseudo_id, collected_at, kept.deltas IS DISTINCT FROM fresh.deltas AS deltas_differ
FROM cases_by_run
JOIN histories_by_run kept USING (run, case_id)
LEFT JOIN true_histories_by_run fresh USING (run, case_id)
WHERE run = 3 AND kept.history IS DISTINCT FROM fresh.history
