-- uses: staged_payer_years
WITH sized AS (
    SELECT *, count(pers_id) OVER (PARTITION BY cohort, year) AS n_in_year FROM staged_payer_years
)
SELECT cohort, year, payer AS ins, if(has_dob, if(has_mult_dob, 'Multiple DOB', 'Single DOB'), 'No DOB') AS dob_status,
       count(pers_id) AS n_persons, count(pers_id) FILTER (n_claims_ok > 0) AS n_persons_ok,
       CAST(sum(baby_count) AS BIGINT) AS n_babies,
       CAST(sum(n_claims) AS BIGINT) AS n_claims, CAST(sum(n_claims_ok) AS BIGINT) AS n_claims_ok,
       count(pers_id) / nullif(any_value(n_in_year), 0) AS pct_of_year
FROM sized, unnest([replace(ins, 'Not Enrolled', 'Other'), 'Total']) AS payers(payer)
GROUP BY ALL
