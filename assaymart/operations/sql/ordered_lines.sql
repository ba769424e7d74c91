-- The live lines of live orders.
SELECT l.assay_id, o.creationtimestamp AS created_at,
    ifnull(o.registrationtimestamp, o.creationtimestamp) AS collected_at,
    ifnull(l.techvalidated_at, l.completiontimestamp) AS ready_at
FROM lab_orderline l JOIN lab_orders o ON o.id = l.order_id
WHERE NOT l.deleted AND NOT o.deleted
