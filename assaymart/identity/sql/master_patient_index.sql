-- uses: load_patients
-- DuckDB counts edits in bytes, so the characters of each pair, up to 127 different ones, are first given a byte each.
WITH RECURSIVE named AS (
    SELECT DISTINCT natural_key_hash AS hash, identity_key AS name, birthdate FROM identified_orders
), candidates AS (
    SELECT a.hash, b.hash AS other, a.name AS one, b.name AS two,
        array_to_string(list_distinct(string_split(a.name || b.name, '')), '') AS alphabet,
        array_to_string([chr(code::INT) FOR code IN range(1, 128)], '') AS bytes
    FROM named a JOIN named b ON a.birthdate = b.birthdate AND abs(length(a.name) - length(b.name)) <= 2
), links AS (
    SELECT hash, other FROM candidates
    WHERE if(hash = other, 0, levenshtein(translate(one, alphabet, bytes), translate(two, alphabet, bytes))) <= 2
), reached AS (
    FROM links UNION SELECT reached.hash, links.other FROM reached JOIN links ON links.hash = reached.other
)
SELECT hash AS natural_key_hash, first(other ORDER BY orders_matched_count DESC, other) AS master_hash,
    first(patient_pseudo_id ORDER BY orders_matched_count DESC, other) AS master_pseudo_id,
    count(*) AS group_patients, sum(orders_matched_count)::BIGINT AS group_orders
FROM reached JOIN load_patients member ON member.natural_key_hash = other
GROUP BY hash
