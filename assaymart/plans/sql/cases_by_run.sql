-- uses: measurements_by_run
-- The stored cases after each run, with the runs that inserted and last changed them. A panel is a sorted list here.
WITH touched AS (
    FROM measurements_by_run JOIN runs USING (run)
    QUALIFY max(updated_at) OVER (PARTITION BY run, orderline_id) > facts_since
), panels AS (
    SELECT run, run_at, orderline_id AS case_id, last(touched ORDER BY updated_at, measurecontext_id) AS head,
        list_sort(list({
            parametr_name: parametr_name, value: value, unit: unit, method: method_name, analyzer: analyser_name,
            ref_min: ref_min, ref_max: ref_max, flag: flag
        }) FILTER (is_kept)) AS panel
    FROM (
        SELECT *,
            measurecontext_id = max(measurecontext_id) OVER (PARTITION BY run, orderline_id, parametr_name) AS is_kept
        FROM touched WHERE parametr_name IS NOT NULL
    ) touched
    GROUP BY ALL
), people AS (
    FROM patients_by_run QUALIFY natural_key_hash = min(natural_key_hash) OVER (PARTITION BY run, patient_pseudo_id)
), offered AS (
    SELECT panels.run AS offered_in, run_at AS offered_at, case_id,
        year(age(head.collected_at, birthdate::TIMESTAMP))::INT AS years,
        {order_id: head.order_id, assay_name: head.assay_name, assay_standardcode: head.assay_standardcode} AS frozen,
        {
            patient_pseudo_id: head.patient_pseudo_id, collected_at: head.collected_at,
            age_years: if(years BETWEEN 0 AND 120, years, NULL), sex: sex_normalized, panel: panel
        } AS mutable
    FROM panels LEFT JOIN people ON people.run = panels.run AND people.patient_pseudo_id = head.patient_pseudo_id
), changes AS (
    FROM offered QUALIFY mutable IS DISTINCT FROM lag(mutable) OVER (PARTITION BY case_id ORDER BY offered_in)
), states AS (
    SELECT run, min(offered_in) AS inserted_in, max(offered_in) AS changed_in, max(offered_at) AS updated_at,
        case_id, arg_min(frozen, offered_in) AS frozen, arg_max(mutable, offered_in) AS mutable
    FROM runs JOIN changes ON offered_in <= run
    GROUP BY ALL
)
SELECT * EXCLUDE (frozen, mutable), unnest(frozen), unnest(mutable) FROM states
