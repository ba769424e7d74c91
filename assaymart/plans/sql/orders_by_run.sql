-- uses: runs
-- The orders as each run saw them.
FROM runs
JOIN (SELECT *, false AS from_audit FROM lab_orders UNION ALL SELECT *, true FROM lab_orders_audit)
    ON committed_at <= run_at
QUALIFY row_number() OVER (PARTITION BY run, id ORDER BY from_audit, committed_at DESC) = 1
