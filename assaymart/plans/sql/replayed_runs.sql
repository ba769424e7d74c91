-- One run, and two replays of all history.
SELECT run, run_at::TIMESTAMP AS run_at, TIMESTAMP '1999-12-31' AS patients_since, patients_since AS facts_since
FROM (VALUES (1, '2026-03-24 12:00'), (2, '2026-04-01 00:00'), (3, '2026-04-01 00:00')) AS listed(run, run_at)
