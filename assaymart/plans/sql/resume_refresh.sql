-- uses: interrupted_runs AS runs, histories_by_run
SELECT measurecontext_id, orderline_id, m.patient_pseudo_id, value, flag, m.updated_at,
    c.updated_at AS case_updated_at, h.updated_at AS history_updated_at
FROM measurements_by_run m
LEFT JOIN cases_by_run c ON c.run = m.run AND c.case_id = orderline_id
LEFT JOIN histories_by_run h ON h.run = m.run AND h.case_id = orderline_id
WHERE m.run = 3
