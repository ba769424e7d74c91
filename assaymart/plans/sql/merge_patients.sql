-- uses: patients_by_run
SELECT * EXCLUDE (run, inserted_in, changed_in) FROM patients_by_run WHERE run = 3
