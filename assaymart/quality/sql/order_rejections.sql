SELECT id AS order_id,
    CASE
        WHEN deleted THEN 'deleted'
        WHEN deleted IS NULL THEN 'deleted_unknown'
        WHEN firstname IS NULL THEN 'no_firstname'
        WHEN lastname IS NULL THEN 'no_lastname'
        WHEN birthdate IS NULL THEN 'no_birthdate'
        WHEN creationtimestamp IS NULL THEN 'no_creation_time'
        WHEN creationtimestamp <= '1999-12-31' THEN 'before_start'
        WHEN creationtimestamp > '2026-04-01' THEN 'after_run'
    END AS reason,
    (SELECT count(*) FROM lab_orderline l WHERE l.order_id = o.id AND NOT l.deleted) AS live_lines
FROM lab_orders o
WHERE reason IS NOT NULL
