-- uses: panel_entries
WITH RECURSIVE base AS (
    SELECT count(DISTINCT order_id) AS order_total FROM panel_entries
), found AS (
    SELECT DISTINCT order_id, parametr_name || ':' || flag AS finding FROM panel_entries WHERE flag IS NOT NULL
), frequent AS (
    SELECT order_id, [finding] AS items
    FROM found, base
    QUALIFY count(*) OVER (PARTITION BY finding) >= greatest(5, 0.01 * order_total)
    UNION ALL
    SELECT order_id, list_append(items, finding)
    FROM frequent JOIN found USING (order_id), base
    WHERE finding > items[-1]
    QUALIFY count(*) OVER (PARTITION BY items, finding) >= greatest(5, 0.01 * order_total)
)
SELECT array_to_string(items, '|') AS findings, len(items)::INT AS set_size, count(*) AS order_count,
    count(*) / order_total AS support
FROM frequent, base
GROUP BY items, order_total
