-- uses: load_history
WITH ranked AS (
    SELECT *, count(*) OVER (PARTITION BY delta_key ORDER BY abs(delta_pct))
        >= 0.95 * count(*) OVER (PARTITION BY delta_key) AS covers
    FROM load_history
    WHERE delta_pct IS NOT NULL
)
SELECT case_id, delta_key, delta_pct, min(abs(delta_pct)) FILTER (covers) OVER (PARTITION BY delta_key) AS limit_pct,
    previous_at, patient_pseudo_id, collected_at
FROM ranked JOIN case_headers USING (case_id)
QUALIFY abs(delta_pct) > limit_pct
