-- uses: load_history
-- One row per case with figures on its panel and its history.
SELECT c.*, history_len, previous_at, oldest_at,
    count(delta_key)::INT AS delta_count, max(abs(delta_pct)) AS max_abs_delta
FROM case_headers c JOIN load_history USING (case_id)
GROUP BY ALL
