-- uses: case_headers
WITH marked AS (
    SELECT case_id, patient_pseudo_id, collected_at, EXISTS (
        FROM lab_measurecontext
        WHERE measureorderline_id = case_id AND committed_at > '2026-03-23 12:00' AND committed_at <= '2026-04-01'
    ) AS changed
    FROM case_headers
)
SELECT c.*, count(p.case_id) AS earlier_changes
FROM marked c
LEFT JOIN marked p ON p.changed AND p.patient_pseudo_id = c.patient_pseudo_id AND p.collected_at < c.collected_at
GROUP BY ALL
HAVING c.changed OR earlier_changes > 0
