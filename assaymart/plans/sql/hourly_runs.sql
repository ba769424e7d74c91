-- Runs in two successive hours, and one after a pause.
SELECT run, run_at::TIMESTAMP AS run_at, since::TIMESTAMP AS patients_since, since::TIMESTAMP AS facts_since
FROM (VALUES
    (1, '2026-03-24 12:00', '1999-12-31 00:00'),
    (2, '2026-03-24 13:00', '2026-03-23 12:00'),
    (3, '2026-04-01 00:00', '2026-03-23 13:00')
) AS listed(run, run_at, since)
