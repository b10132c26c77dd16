-- uses: staged_delivery_hits
WITH hits AS (
    SELECT *, ifnull(baby_count, 1) AS babies,
           max(age_ok) OVER claim AS ok, max(age_at_dos) OVER claim AS claim_age, min(dos) OVER claim AS claim_dos
    FROM staged_delivery_hits
    WINDOW claim AS (PARTITION BY year, pers_id, clm_id)
)
SELECT year, pers_id, max(babies) AS baby_count, max(babies) FILTER (ok) AS baby_count_age_ok,
       dob_derv, has_dob, has_mult_dob, max(ok) AS any_claim_age_ok,
       min(claim_age) AS min_age_at_dos, max(claim_age) AS max_age_at_dos,
       count(DISTINCT [clm_id]) AS n_claims, count(DISTINCT [clm_id]) FILTER (ok) AS n_claims_age_ok,
       count(*) AS n_code_hits, count(*) FILTER (ok) AS n_code_hits_age_ok,
       min(claim_dos) AS first_dos, max(claim_dos) AS last_dos
FROM hits
GROUP BY ALL
