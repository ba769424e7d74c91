-- uses: load_patients
WITH levels(disclosure, birth_unit, first_unit) AS (VALUES
    ('birthdate', 'day', NULL),
    ('birth_year', 'year', NULL),
    ('birthdate_first_day', 'day', 'day'),
    ('birth_year_first_month', 'year', 'month')
), sizes AS (
    SELECT disclosure, count(*) AS size
    FROM levels, load_patients
    JOIN (SELECT natural_key_hash, min(collected_at) AS first_at FROM identified_orders GROUP BY ALL)
        USING (natural_key_hash)
    GROUP BY disclosure, sex_normalized, date_trunc(birth_unit, birthdate), date_trunc(first_unit, first_at)
)
SELECT disclosure, ifnull(sum(size), 0)::BIGINT AS patients, count(size) AS group_count,
    count(*) FILTER (size = 1) AS unique_patients, ifnull(sum(size) FILTER (size < 5), 0)::BIGINT AS patients_below_5,
    ifnull(max(size), 0) AS largest_group
FROM levels LEFT JOIN sizes USING (disclosure)
GROUP BY ALL
