-- The window of a first load: from a day before the first watermark up to the time of the extract.
SELECT TIMESTAMP '1999-12-31' AS after_time, TIMESTAMP '2026-04-01' AS until_time
