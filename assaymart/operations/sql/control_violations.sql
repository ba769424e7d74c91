WITH charted AS (
    SELECT m.id AS measurecontext_id, method_id, measureparameter_id, m.committed_at, numericvalue,
        (numericvalue::DECIMAL(28, 6) * count(*) OVER chart - sum(numericvalue) OVER chart) / count(*) OVER chart
            / stddev_samp(numericvalue) OVER chart AS z
    FROM lab_measurecontext m
    JOIN lab_orderline l ON l.id = m.measureorderline_id
    JOIN lab_assay assay ON assay.id = l.assay_id AND assay.standardcode = 'QC'
    WHERE m.deleted IS NOT TRUE AND numericvalue IS NOT NULL AND method_id IS NOT NULL
        AND measureparameter_id IS NOT NULL
    WINDOW chart AS (PARTITION BY method_id, measureparameter_id)
    QUALIFY min(numericvalue) OVER chart < max(numericvalue) OVER chart
)
SELECT * EXCLUDE (z), abs(z) > 3 AS beyond_3s,
    abs(sum(if(abs(z) > 2, sign(z), 0)) OVER (chart ROWS 1 PRECEDING)) = 2 AS two_beyond_2s,
    abs(sum(sign(z)) OVER (chart ROWS 9 PRECEDING)) = 10 AS ten_one_side
FROM charted
WINDOW chart AS (PARTITION BY method_id, measureparameter_id ORDER BY committed_at, measurecontext_id)
QUALIFY beyond_3s OR two_beyond_2s OR ten_one_side
