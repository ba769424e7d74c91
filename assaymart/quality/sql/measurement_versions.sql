SELECT id AS measurecontext_id, row_number() OVER versions::INT AS version_no, committed_at AS valid_from,
    lead(committed_at) OVER versions AS valid_to, numericvalue, lag(numericvalue) OVER versions AS previous_value,
    CASE
        WHEN version_no = 1 THEN 'insert'
        WHEN deleted AND lag(deleted) OVER versions IS NOT TRUE THEN 'delete'
        WHEN deleted IS NOT TRUE AND lag(deleted) OVER versions THEN 'restore'
        WHEN numericvalue IS DISTINCT FROM previous_value THEN 'value'
        ELSE 'other'
    END AS change_kind
FROM (SELECT *, false AS is_current FROM lab_measurecontext_audit UNION SELECT *, true FROM lab_measurecontext)
WINDOW versions AS (PARTITION BY id ORDER BY is_current, committed_at)
