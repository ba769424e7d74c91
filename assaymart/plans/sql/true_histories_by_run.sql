-- uses: cases_by_run
-- The history and deltas that follow from the cases stored after each run, for the cases that have a past.
WITH links AS (
    SELECT c.run, c.case_id, p.case_id AS prior_id,
        row_number() OVER (PARTITION BY c.run, c.case_id ORDER BY p.collected_at DESC, p.case_id DESC) AS prior_rank
    FROM cases_by_run c
    JOIN cases_by_run p ON p.run = c.run AND p.patient_pseudo_id = c.patient_pseudo_id
        AND p.collected_at < c.collected_at
    QUALIFY prior_rank <= 5
), pasts AS (
    SELECT links.run, links.case_id, list({collected_at: collected_at, panel: panel} ORDER BY prior_rank) AS history
    FROM links JOIN cases_by_run p ON p.run = links.run AND p.case_id = prior_id
    GROUP BY ALL
), millionths AS (
    SELECT run, case_id, this.parametr_name,
        (this.value::DECIMAL(30, 6) * 1000000)::HUGEINT AS c, (that.value::DECIMAL(30, 6) * 1000000)::HUGEINT AS p
    FROM (SELECT run, case_id, unnest(panel) AS this FROM cases_by_run)
    JOIN (SELECT run, case_id, unnest(history[1].panel) AS that FROM pasts) USING (run, case_id)
    WHERE this.parametr_name = that.parametr_name AND this.value IS NOT NULL AND that.value IS NOT NULL
), checks AS (
    SELECT run, case_id, list_sort(list({
        delta_key: parametr_name || '_delta_pct',
        delta_pct:
            (sign(c - p) * sign(p) * ((2000 * abs(c - p) + abs(p)) // nullif(2 * abs(p), 0)) * 0.1)::DECIMAL(25, 1)
    })) AS deltas
    FROM millionths
    GROUP BY ALL
)
FROM pasts LEFT JOIN checks USING (run, case_id)
