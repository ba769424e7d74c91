WITH RECURSIVE carried AS (
    SELECT DISTINCT id, sha256(
        lower(concat_ws('|', trim(firstname, ' '), trim(lastname, ' '), ifnull(trim(middlename, ' '), ''), birthdate))
    ) AS hash
    FROM (FROM lab_orders UNION ALL FROM lab_orders_audit)
    WHERE COLUMNS(['firstname', 'lastname', 'birthdate']) IS NOT NULL
), links AS (
    SELECT DISTINCT a.hash, b.hash AS other FROM carried a JOIN carried b ON a.id = b.id AND a.hash <> b.hash
), reached AS (
    FROM links UNION SELECT reached.hash, links.other FROM reached JOIN links ON links.hash = reached.other
)
SELECT hash AS natural_key_hash, min(other) AS tangle_id, count(*) AS tangle_size,
    (SELECT count(*) FROM links WHERE links.hash = reached.hash) AS links
FROM reached
GROUP BY hash
