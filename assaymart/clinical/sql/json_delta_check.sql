-- uses: case_priors
WITH texts AS (
    SELECT case_id, parametr_name, ifnull(value::VARCHAR, resultrefcharstatus_raw) AS shown,
        ifnull(regexp_full_match(shown, '-?[0-9]+([.][0-9]+)?'), false) AS is_plain,
        if(regexp_full_match(shown, '-?[0-9]+([.][0-9]{1,6}0*)?'), try_cast(shown AS DECIMAL(18, 6)), NULL) AS parsed
    FROM panel_entries
), paired AS (
    SELECT link.case_id, this.parametr_name, this.shown AS current_text, that.shown AS previous_text,
        this.is_plain AND that.is_plain AS comparable,
        (this.parsed::DECIMAL(30, 6) * 1000000)::HUGEINT AS c, (that.parsed::DECIMAL(30, 6) * 1000000)::HUGEINT AS p
    FROM case_priors link
    JOIN texts this ON this.case_id = link.case_id
    JOIN texts that ON that.case_id = link.prior_case_id AND that.parametr_name = this.parametr_name
    WHERE prior_rank = 1
)
SELECT * EXCLUDE (c, p),
    (sign(c - p) * sign(p) * ((2000 * abs(c - p) + abs(p)) // nullif(2 * abs(p), 0)) * 0.1)::DECIMAL(25, 1) AS delta_pct
FROM paired
