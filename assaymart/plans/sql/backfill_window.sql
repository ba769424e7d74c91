-- The window of a backfill from the start of 2026.
SELECT TIMESTAMP '2025-12-31' AS after_time, TIMESTAMP '2026-04-01' AS until_time
