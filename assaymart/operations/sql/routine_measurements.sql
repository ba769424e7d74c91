-- uses: load_measurements
-- The measurements of patient samples.
FROM load_measurements WHERE assay_standardcode IS DISTINCT FROM 'QC'
