-- uses: histories_by_run
-- Every case of the last run, rebuilt where its line loses measurements to deletions. An emptied one has no panel.
WITH marked AS (
    SELECT *, measurecontext_id IN (SELECT id FROM lab_measurecontext WHERE deleted)
        OR orderline_id IN (SELECT id FROM lab_orderline WHERE deleted)
        OR order_id IN (SELECT id FROM lab_orders WHERE deleted) AS is_withdrawn
    FROM measurements_by_run WHERE run = 3
), panels AS (
    SELECT orderline_id AS case_id, last(remaining ORDER BY updated_at, measurecontext_id) AS head,
        list_sort(list({
            parametr_name: parametr_name, value: value, unit: unit, method: method_name, analyzer: analyser_name,
            ref_min: ref_min, ref_max: ref_max, flag: flag
        }) FILTER (is_kept)) AS panel
    FROM (
        SELECT *, measurecontext_id = max(measurecontext_id) OVER (PARTITION BY orderline_id, parametr_name) AS is_kept
        FROM marked WHERE parametr_name IS NOT NULL AND NOT is_withdrawn
    ) remaining
    GROUP BY ALL
), people AS (
    FROM patients_by_run WHERE run = 3
    QUALIFY natural_key_hash = min(natural_key_hash) OVER (PARTITION BY patient_pseudo_id)
), compared AS (
    SELECT case_id, removed_measurements, year(age(head.collected_at, birthdate::TIMESTAMP))::INT AS years,
        {
            patient_pseudo_id: c.patient_pseudo_id, collected_at: c.collected_at, age_years: age_years, sex: sex,
            panel: c.panel
        } AS was,
        {
            patient_pseudo_id: head.patient_pseudo_id, collected_at: head.collected_at,
            age_years: if(years BETWEEN 0 AND 120, years, NULL), sex: sex_normalized, panel: panels.panel
        } AS rebuilt
    FROM cases_by_run c
    JOIN (SELECT orderline_id AS case_id, count(*) FILTER (is_withdrawn) removed_measurements FROM marked GROUP BY ALL)
        USING (case_id)
    LEFT JOIN panels USING (case_id)
    LEFT JOIN people ON people.patient_pseudo_id = head.patient_pseudo_id
    WHERE c.run = 3
)
SELECT case_id, removed_measurements, false AS is_changed, unnest(was) FROM compared WHERE removed_measurements = 0
UNION ALL
SELECT case_id, removed_measurements, was IS DISTINCT FROM rebuilt, unnest(rebuilt)
FROM compared WHERE removed_measurements > 0
