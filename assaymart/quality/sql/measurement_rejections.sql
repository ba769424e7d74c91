SELECT m.id AS measurecontext_id, m.measureorderline_id AS orderline_id,
    CASE
        WHEN m.deleted THEN 'deleted'
        WHEN l.id IS NULL THEN 'no_line'
        WHEN l.deleted IS NOT FALSE THEN 'line_not_live'
        WHEN o.id IS NULL THEN 'no_order'
        WHEN o.deleted IS NOT FALSE THEN 'order_not_live'
        WHEN assay.id IS NULL THEN 'no_assay'
        WHEN ready_at IS NULL THEN 'not_ready'
        WHEN ready_at <= '1999-12-31' OR ready_at > '2026-04-01' THEN 'outside_window'
    END AS reason
FROM lab_measurecontext m
LEFT JOIN (SELECT *, ifnull(techvalidated_at, completiontimestamp) AS ready_at FROM lab_orderline) l
    ON l.id = m.measureorderline_id
LEFT JOIN lab_orders o ON o.id = l.order_id
LEFT JOIN lab_assay assay ON assay.id = l.assay_id
WHERE reason IS NOT NULL
