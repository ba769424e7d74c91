-- uses: master_patient_index, load_cases, case_headers
-- The cases of a first load with the pseudonym of their order's master, and the age and sex that go with it.
WITH people AS (
    FROM load_patients WHERE natural_key_hash IN (SELECT master_hash FROM master_patient_index)
    QUALIFY natural_key_hash = min(natural_key_hash) OVER (PARTITION BY patient_pseudo_id)
), owners AS (
    SELECT order_id, master_pseudo_id FROM identified_orders JOIN master_patient_index USING (natural_key_hash)
), panels AS (
    SELECT case_id, list_sort(list({
        parametr_name: parametr_name, value: value, unit: unit, method: method, analyzer: analyzer,
        ref_min: ref_min, ref_max: ref_max, flag: flag
    })) AS panel
    FROM load_cases
    GROUP BY ALL
)
SELECT case_id, c.patient_pseudo_id AS old_pseudo_id, master_pseudo_id AS patient_pseudo_id, collected_at,
    list_filter([year(age(collected_at, birthdate::TIMESTAMP))::INT], lambda n: n BETWEEN 0 AND 120)[1] AS age_years,
    sex_normalized AS sex, panel
FROM case_headers c JOIN panels USING (case_id) LEFT JOIN owners USING (order_id)
LEFT JOIN people ON people.patient_pseudo_id = master_pseudo_id
