-- uses: panel_entries
WITH banded AS (
    SELECT parametr_name, patient_pseudo_id, flag, [ifnull(sex, 'unknown'), 'all'] AS sexes, [
        CASE
            WHEN age_years IS NULL THEN 'unknown'
            WHEN age_years <= 17 THEN '0-17'
            WHEN age_years <= 44 THEN '18-44'
            WHEN age_years <= 64 THEN '45-64'
            ELSE '65+'
        END, 'all'
    ] AS bands
    FROM panel_entries
    WHERE value IS NOT NULL
)
SELECT parametr_name, sex, age_band, count(*) AS results, count(*) FILTER (flag = 'L') AS low_results,
    count(*) FILTER (flag = 'H') AS high_results, count(DISTINCT patient_pseudo_id) AS patients,
    count(flag) / count(*) AS abnormal_share
FROM banded, unnest(sexes) AS s(sex), unnest(bands) AS b(age_band)
GROUP BY ALL
