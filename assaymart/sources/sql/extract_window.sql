WITH lines AS (
    SELECT id, order_id, ifnull(techvalidated_at, completiontimestamp) AS load_time
    FROM lab_orderline
    WHERE load_time > '2026-03-23 12:00' AND load_time <= '2026-04-01'
)
SELECT 'lab_orders' AS source_table, id, creationtimestamp AS load_time,
    ifnull(load_time > '2026-03-23 12:00' AND load_time <= '2026-04-01', false) AS in_window
FROM lab_orders
WHERE in_window OR id IN (SELECT order_id FROM lines)
UNION ALL
SELECT 'lab_orderline', id, load_time, true FROM lines
UNION ALL
SELECT 'lab_measurecontext', m.id, load_time, true
FROM lab_measurecontext m JOIN lines ON lines.id = measureorderline_id
