-- uses: hourly_runs AS runs, histories_by_run
SELECT case_id, patient_pseudo_id, collected_at, age_years, sex, len(panel)::INT AS panel_size,
    list_count([entry.flag FOR entry IN panel])::INT AS flagged, ifnull(len(history), 0)::INT AS history_len,
    history[1].collected_at AS previous_at, ifnull(len(deltas), 0)::INT AS delta_count,
    list_max([abs(delta.delta_pct) FOR delta IN deltas]) AS max_abs_delta,
    c.updated_at AS case_updated_at, h.updated_at AS history_updated_at
FROM cases_by_run c JOIN histories_by_run h USING (run, case_id)
WHERE run = 3
