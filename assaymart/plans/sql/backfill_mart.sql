-- uses: backfill_window AS load_window, case_overview
SELECT case_id, patient_pseudo_id, collected_at, age_years, sex, panel_size, history_len, previous_at, delta_count
FROM case_overview
