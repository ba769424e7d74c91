-- uses: orders_by_run, lines_by_run, values_by_run
SELECT 'lab_orders' AS source_table, id, from_audit, committed_at, deleted, NULL::BIGINT AS parent_id,
    creationtimestamp AS load_time, NULL::DECIMAL(18, 6) AS numericvalue
FROM orders_by_run WHERE run_at = '2026-03-24 12:00'
UNION ALL
SELECT 'lab_orderline', id, from_audit, committed_at, deleted, order_id,
    ifnull(techvalidated_at, completiontimestamp), NULL
FROM lines_by_run WHERE run_at = '2026-03-24 12:00'
UNION ALL
SELECT 'lab_measurecontext', id, from_audit, committed_at, deleted, measureorderline_id, NULL, numericvalue
FROM values_by_run WHERE run_at = '2026-03-24 12:00'
