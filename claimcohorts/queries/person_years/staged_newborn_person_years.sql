-- uses: staged_newborn_hits
WITH hits AS (
    SELECT *, max(in_dob_window) OVER claim AS ok, min(days_from_dob) OVER claim AS claim_day,
           min(dos) OVER claim AS claim_dos
    FROM staged_newborn_hits
    WINDOW claim AS (PARTITION BY year, pers_id, clm_id)
)
SELECT year, pers_id, dob_derv, has_dob, has_mult_dob, max(ok) AS any_claim_in_window,
       min(claim_day) AS min_days_from_dob, max(claim_day) AS max_days_from_dob,
       count(DISTINCT [clm_id]) AS n_claims, count(DISTINCT [clm_id]) FILTER (ok) AS n_claims_in_window,
       count(*) AS n_code_hits, count(*) FILTER (ok) AS n_code_hits_in_window,
       min(claim_dos) AS first_dos, max(claim_dos) AS last_dos
FROM hits
GROUP BY ALL
