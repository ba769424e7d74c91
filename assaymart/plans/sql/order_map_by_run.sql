-- uses: patients_by_run
-- The stored order map after each run, with the runs that inserted and last changed each row.
WITH offered AS (
    SELECT run AS offered_in, order_id, first(patient_pseudo_id ORDER BY updated_at DESC, patient_pseudo_id) AS winner
    FROM patients_by_run JOIN runs USING (run), unnest(order_ids) AS listed(order_id)
    WHERE updated_at > patients_since
    GROUP BY ALL
), changes AS (
    FROM offered QUALIFY winner IS DISTINCT FROM lag(winner) OVER (PARTITION BY order_id ORDER BY offered_in)
)
SELECT run, min(offered_in) AS inserted_in, max(offered_in) AS changed_in,
    order_id, arg_max(winner, offered_in) AS patient_pseudo_id
FROM runs JOIN changes ON offered_in <= run
GROUP BY ALL
