-- Three runs, of which the second commits the patient steps only.
SELECT run, COLUMNS(* EXCLUDE (run))::TIMESTAMP
FROM (VALUES
    (1, '2026-03-24 12:00', '1999-12-31 00:00', '1999-12-31 00:00'),
    (2, '2026-03-26 00:00', '2026-03-23 12:00', NULL),
    (3, '2026-04-01 00:00', '2026-03-25 00:00', '2026-03-23 12:00')
) AS listed(run, run_at, patients_since, facts_since)
