-- uses: load_window
-- The orders that get a patient.
SELECT
    * EXCLUDE (id), id AS order_id,
    coalesce(registrationtimestamp, creationtimestamp) AS collected_at,
    lower(concat_ws('|', trim(firstname, ' '), trim(lastname, ' '), ifnull(trim(middlename, ' '), ''), birthdate))
        AS identity_key,
    sha256(identity_key) AS natural_key_hash,
    sha256(identity_key || salt) AS salted_hash,
    'p_' || salted_hash[:12] AS patient_pseudo_id
FROM lab_orders, load_window, (SELECT min(salt_value) AS salt FROM pseudonymization_config)
WHERE NOT deleted AND COLUMNS(['firstname', 'lastname', 'birthdate']) IS NOT NULL
    AND creationtimestamp > after_time AND creationtimestamp <= until_time
