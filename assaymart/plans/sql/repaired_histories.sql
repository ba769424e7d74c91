-- The history and deltas that follow from a table ``repaired_cases``, for each case of it that has a panel.
WITH cases AS (
    FROM repaired_cases WHERE panel IS NOT NULL
), links AS (
    SELECT c.case_id, p.case_id AS prior_id,
        row_number() OVER (PARTITION BY c.case_id ORDER BY p.collected_at DESC, p.case_id DESC) AS prior_rank
    FROM cases c JOIN cases p ON p.patient_pseudo_id = c.patient_pseudo_id AND p.collected_at < c.collected_at
    QUALIFY prior_rank <= 5
), pasts AS (
    SELECT links.case_id, list({collected_at: collected_at, panel: panel} ORDER BY prior_rank) AS history
    FROM links JOIN cases p ON p.case_id = prior_id
    GROUP BY ALL
), millionths AS (
    SELECT case_id, this.parametr_name,
        (this.value::DECIMAL(30, 6) * 1000000)::HUGEINT AS c, (that.value::DECIMAL(30, 6) * 1000000)::HUGEINT AS p
    FROM (SELECT case_id, unnest(panel) AS this FROM cases)
    JOIN (SELECT case_id, unnest(history[1].panel) AS that FROM pasts) USING (case_id)
    WHERE this.parametr_name = that.parametr_name AND this.value IS NOT NULL AND that.value IS NOT NULL
), checks AS (
    SELECT case_id, list_sort(list({
        delta_key: parametr_name || '_delta_pct',
        delta_pct:
            (sign(c - p) * sign(p) * ((2000 * abs(c - p) + abs(p)) // nullif(2 * abs(p), 0)) * 0.1)::DECIMAL(25, 1)
    })) AS deltas
    FROM millionths
    GROUP BY ALL
)
SELECT case_id, history, deltas, ifnull(len(history), 0)::INT AS history_len, history[1].collected_at AS previous_at,
    ifnull(len(deltas), 0)::INT AS delta_count, list_max([abs(delta.delta_pct) FOR delta IN deltas]) AS max_abs_delta
FROM cases LEFT JOIN pasts USING (case_id) LEFT JOIN checks USING (case_id)
