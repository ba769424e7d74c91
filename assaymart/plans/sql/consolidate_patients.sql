-- uses: consolidated_cases AS repaired_cases, repaired_histories, case_priors
WITH old_histories AS (
    SELECT link.case_id, list({collected_at: collected_at, panel: panel} ORDER BY prior_rank) AS old_history
    FROM case_priors link JOIN repaired_cases p ON p.case_id = prior_case_id
    GROUP BY ALL
)
SELECT case_id, old_pseudo_id, patient_pseudo_id, age_years, sex, history_len, previous_at, delta_count, max_abs_delta,
    history IS DISTINCT FROM old_history AS history_changed
FROM repaired_cases JOIN repaired_histories USING (case_id) LEFT JOIN old_histories USING (case_id)
