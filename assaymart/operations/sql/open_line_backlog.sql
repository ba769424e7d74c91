-- uses: ordered_lines
SELECT midnight::DATE AS backlog_date, assay_id, count(*) AS open_lines,
    count(*) FILTER (created_at < midnight - INTERVAL 24 HOURS) AS overdue_lines, min(created_at) AS oldest_created_at
FROM ordered_lines, generate_series(TIMESTAMP '2025-10-01', TIMESTAMP '2026-04-01', INTERVAL 1 DAY) AS days(midnight)
WHERE created_at <= midnight AND (ready_at IS NULL OR ready_at > midnight)
GROUP BY ALL
