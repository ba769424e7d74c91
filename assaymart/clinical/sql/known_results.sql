-- uses: panel_entries
-- The panel entries that have a patient, a time and a value.
FROM panel_entries WHERE COLUMNS(['patient_pseudo_id', 'collected_at', 'value']) IS NOT NULL
