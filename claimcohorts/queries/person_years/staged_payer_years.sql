-- uses: staged_delivery_person_years, staged_newborn_person_years, yearly_payers
WITH both_cohorts AS (
    SELECT 'Deliveries' AS cohort, * RENAME (n_claims_age_ok AS n_claims_ok, n_code_hits_age_ok AS n_code_hits_ok)
    FROM staged_delivery_person_years
    UNION ALL BY NAME
    SELECT 'Newborns' AS cohort, * RENAME (n_claims_in_window AS n_claims_ok, n_code_hits_in_window AS n_code_hits_ok)
    FROM staged_newborn_person_years
)
SELECT DISTINCT both_cohorts.*, ifnull(ins, 'Not Enrolled') AS ins
FROM both_cohorts LEFT JOIN yearly_payers USING (pers_id, year)
WHERE year BETWEEN 2019 AND 2024
