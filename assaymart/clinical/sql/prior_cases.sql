-- uses: case_priors
SELECT link.*, count(that.case_id)::INT AS shared_parameters
FROM case_priors link
JOIN panel_entries this ON this.case_id = link.case_id
LEFT JOIN panel_entries that ON that.case_id = link.prior_case_id AND that.parametr_name = this.parametr_name
GROUP BY ALL
