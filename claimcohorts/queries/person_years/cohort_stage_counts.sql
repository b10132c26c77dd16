-- uses: staged_payer_years
WITH everyone AS (
    SELECT *, baby_count AS babies, n_claims AS claims, n_code_hits AS hits FROM staged_payer_years
), qualifying AS (
    SELECT *, baby_count_age_ok, n_claims_ok, n_code_hits_ok FROM staged_payer_years WHERE has_dob AND n_claims_ok > 0
), stages(stage) AS (
              SELECT '0. All matched claims', * FROM everyone
    UNION ALL SELECT '1. + DOB present', * FROM everyone WHERE has_dob
    UNION ALL SELECT '2. + claim with age 12-50 at DOS', * FROM qualifying WHERE cohort = 'Deliveries'
    UNION ALL SELECT '2. + claim within 7 days of DOB', * FROM qualifying WHERE cohort = 'Newborns'
    UNION ALL SELECT '3. + single DOB only', * FROM qualifying WHERE NOT has_mult_dob
)
SELECT cohort, CAST(stage[1] AS INTEGER) AS stage_num, stage, year, ins, count(pers_id) AS n_persons,
       CAST(sum(babies) AS BIGINT) AS n_babies, CAST(sum(baby_count) AS BIGINT) AS n_babies_asis,
       CAST(sum(claims) AS BIGINT) AS n_claims, CAST(sum(hits) AS BIGINT) AS n_code_hits
FROM stages
GROUP BY ALL
