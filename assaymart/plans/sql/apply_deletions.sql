-- uses: cases_after_deletions AS repaired_cases, repaired_histories
WITH concerned AS (
    SELECT unnest([c.patient_pseudo_id, was.patient_pseudo_id])
    FROM repaired_cases c JOIN cases_by_run was USING (case_id)
    WHERE is_changed AND run = 3
), renewed AS (
    SELECT case_id, fresh.history, fresh.deltas, TIMESTAMP '2026-04-01 01:00' AS updated_at
    FROM repaired_cases JOIN repaired_histories fresh USING (case_id) JOIN histories_by_run kept USING (case_id)
    WHERE run = 3 AND (is_changed OR patient_pseudo_id IN (FROM concerned))
        AND (fresh.history IS DISTINCT FROM kept.history OR fresh.deltas IS DISTINCT FROM kept.deltas)
), histories AS (
    FROM renewed
    UNION ALL
    SELECT case_id, history, deltas, updated_at FROM histories_by_run ANTI JOIN renewed USING (case_id) WHERE run = 3
)
SELECT c.case_id, CASE WHEN panel IS NULL THEN 'removed' WHEN is_changed THEN 'changed' ELSE 'unchanged' END AS action,
    removed_measurements, len(panel)::INT AS panel_size,
    if(panel IS NULL, NULL, ifnull(len(history), 0))::INT AS history_len, history[1].collected_at AS previous_at,
    if(panel IS NULL, NULL, ifnull(len(deltas), 0))::INT AS delta_count,
    list_max([abs(delta.delta_pct) FOR delta IN deltas]) AS max_abs_delta, updated_at AS history_updated_at
FROM repaired_cases c LEFT JOIN histories h ON h.case_id = if(panel IS NULL, NULL, c.case_id)
