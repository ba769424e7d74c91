-- uses: true_histories_by_run
-- The stored histories after each run, with the runs that inserted and last changed them.
WITH affected AS (
    FROM cases_by_run JOIN runs USING (run)
    QUALIFY updated_at > facts_since OR patient_pseudo_id IS NOT NULL AND collected_at
        > min(collected_at) FILTER (updated_at > facts_since) OVER (PARTITION BY run, patient_pseudo_id)
), changes AS (
    SELECT run AS offered_in, run_at AS offered_at, case_id, {history: history, deltas: deltas} AS mutable
    FROM affected LEFT JOIN true_histories_by_run USING (run, case_id)
    QUALIFY mutable IS DISTINCT FROM lag(mutable) OVER (PARTITION BY case_id ORDER BY offered_in)
), states AS (
    SELECT run, min(offered_in) AS inserted_in, max(offered_in) AS changed_in, max(offered_at) AS updated_at,
        case_id, arg_max(mutable, offered_in) AS mutable
    FROM runs JOIN changes ON offered_in <= run
    GROUP BY ALL
)
SELECT * EXCLUDE (mutable), unnest(mutable) FROM states
