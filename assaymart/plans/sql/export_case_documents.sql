-- uses: case_overview
SELECT case_id, panel_size,
    (7 * count(*) - count(value) - count(unit) - count(method_name) - count(analyser_name)
        - count(ref_min) - count(ref_max) - count(flag))::INT AS null_fields,
    max(value) AS max_value, history_len, delta_count, previous_at
FROM case_overview JOIN panel_entries USING (case_id)
GROUP BY ALL
