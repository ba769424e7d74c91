WITH timed AS (
    SELECT 'lab_orders' AS source_table, id, creationtimestamp AS load_time, committed_at FROM lab_orders
    UNION ALL
    SELECT 'lab_orderline', id, ifnull(techvalidated_at, completiontimestamp), committed_at FROM lab_orderline
    UNION ALL
    SELECT 'lab_measurecontext', m.id, ifnull(techvalidated_at, completiontimestamp),
        greatest(m.committed_at, l.committed_at)
    FROM lab_measurecontext m JOIN lab_orderline l ON l.id = m.measureorderline_id
)
SELECT source_table, id, load_time,
    date_trunc('hour', greatest(load_time, committed_at) - INTERVAL 1 MICROSECOND) + INTERVAL 1 HOUR AS first_run,
    date_sub('hour', load_time, first_run) AS overlap_hours, overlap_hours > 24 AS missed
FROM timed
WHERE overlap_hours >= 1
