-- uses: orders_by_run
-- The stored patients after each run, with the runs that inserted and last changed them.
WITH claims AS (
    SELECT run AS claimed_in, run_at AS claimed_at, id, birthdate, sex,
        lower(concat_ws('|', trim(firstname, ' '), trim(lastname, ' '), ifnull(trim(middlename, ' '), ''), birthdate))
            AS identity_key
    FROM orders_by_run
    WHERE NOT deleted AND COLUMNS(['firstname', 'lastname', 'birthdate']) IS NOT NULL
        AND creationtimestamp > patients_since AND creationtimestamp <= run_at
    QUALIFY run = min(run) OVER (PARTITION BY identity_key, id)
)
SELECT run, min(claimed_in) AS inserted_in, max(claimed_in) AS changed_in, sha256(identity_key) AS natural_key_hash,
    'p_' || sha256(identity_key || salt)[:12] AS patient_pseudo_id, list_sort(list(id)) AS order_ids, birthdate,
    first(sex ORDER BY claimed_in, votes DESC, sex)::VARCHAR AS sex_normalized,
    count(*) AS orders_matched_count, count(*) > 15 AS needs_manual_review, max(claimed_at) AS updated_at
FROM runs, (SELECT min(salt_value) AS salt FROM pseudonymization_config),
    (SELECT *, count(sex) OVER (PARTITION BY identity_key, claimed_in, sex) AS votes FROM claims)
WHERE claimed_in <= run
GROUP BY ALL
