-- uses: infant_spine
-- A claim number is wrapped in a list so that a missing one counts as a claim too.
SELECT pers_id, min(dos_from) AS first_any_claim_dt, CAST(min(dos_from - dob) AS INTEGER) AS days_to_first_any_claim,
       count(DISTINCT [clm_id]) FILTER (dos_from - dob <= 30) AS n_any_claims_30d,
       count(DISTINCT [clm_id]) FILTER (dos_from - dob <= 60) AS n_any_claims_60d,
       count(DISTINCT [clm_id]) FILTER (dos_from - dob <= 90) AS n_any_claims_90d,
       count(DISTINCT [clm_id]) AS n_any_claims_400d
FROM infant_spine JOIN medical_adj USING (pers_id)
WHERE dos_from - dob BETWEEN 0 AND 400
GROUP BY ALL
