-- uses: case_headers
SELECT c.case_id, c.patient_pseudo_id, p.case_id AS partner_case_id,
    date_sub('second', c.collected_at, p.collected_at) AS offset_seconds, p.flagged AS partner_flagged
FROM case_headers c
LEFT JOIN case_headers p ON p.assay_standardcode = 'BIO' AND p.patient_pseudo_id = c.patient_pseudo_id
    AND p.collected_at BETWEEN c.collected_at - INTERVAL 168 HOURS AND c.collected_at + INTERVAL 168 HOURS
WHERE c.assay_standardcode = 'CBC'
QUALIFY row_number() OVER (
    PARTITION BY c.case_id
    ORDER BY abs(epoch_us(p.collected_at) - epoch_us(c.collected_at)), p.collected_at, p.case_id
) = 1
