-- uses: load_patients, load_measurements
-- The measurement that each panel keeps for each parameter, with the patient's age and sex.
SELECT m.*, orderline_id AS case_id, sex_normalized AS sex,
    list_filter([year(age(collected_at, birthdate::TIMESTAMP))::INT], lambda n: n BETWEEN 0 AND 120)[1] AS age_years
FROM load_measurements m
LEFT JOIN (
    FROM load_patients QUALIFY natural_key_hash = min(natural_key_hash) OVER (PARTITION BY patient_pseudo_id)
) USING (patient_pseudo_id)
WHERE parametr_name IS NOT NULL
QUALIFY measurecontext_id = max(measurecontext_id) OVER (PARTITION BY orderline_id, parametr_name)
