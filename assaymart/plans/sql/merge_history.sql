-- uses: histories_by_run
SELECT case_id, delta.delta_key, delta.delta_pct, ifnull(len(history), 0)::INT AS history_len,
    ifnull(list_sum([len(item.panel) FOR item IN history]), 0)::INT AS history_entries,
    history[1].collected_at AS previous_at, history[-1].collected_at AS oldest_at, updated_at
FROM (SELECT *, unnest(ifnull(deltas, [NULL])) AS delta FROM histories_by_run WHERE run = 3)
