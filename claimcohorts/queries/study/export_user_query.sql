-- uses: infant_records
SELECT row_number() OVER (ORDER BY days_to_first_any_claim DESC NULLS FIRST, dob, pers_id) AS row_no,
       pers_id, dob, ins, days_to_enroll, days_to_first_any_claim, nb_claim_30d AS has_claim
FROM infant_records WHERE days_to_enroll <= 360 AND birth_year BETWEEN 2019 AND 2025
