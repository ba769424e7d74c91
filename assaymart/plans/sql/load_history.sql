-- uses: case_priors
WITH millionths AS (
    SELECT link.case_id, this.parametr_name,
        (this.value::DECIMAL(30, 6) * 1000000)::HUGEINT AS c, (that.value::DECIMAL(30, 6) * 1000000)::HUGEINT AS p
    FROM case_priors link
    JOIN panel_entries this ON this.case_id = link.case_id
    JOIN panel_entries that ON that.case_id = link.prior_case_id AND that.parametr_name = this.parametr_name
    WHERE prior_rank = 1 AND this.value IS NOT NULL AND that.value IS NOT NULL
), histories AS (
    SELECT case_id, count(prior_rank)::INT AS history_len, ifnull(sum(prior_entries), 0)::INT AS history_entries,
        max(prior_collected_at) AS previous_at, min(prior_collected_at) AS oldest_at
    FROM case_headers LEFT JOIN case_priors USING (case_id)
    GROUP BY ALL
)
SELECT case_id, parametr_name || '_delta_pct' AS delta_key,
    (sign(c - p) * sign(p) * ((2000 * abs(c - p) + abs(p)) // nullif(2 * abs(p), 0)) * 0.1)::DECIMAL(25, 1)
        AS delta_pct,
    history_len, history_entries, previous_at, oldest_at
FROM histories LEFT JOIN millionths USING (case_id)
