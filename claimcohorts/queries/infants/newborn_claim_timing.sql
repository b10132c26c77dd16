-- uses: newborn_code_hits
SELECT pers_id, min(dos) AS first_nb_claim_dt, arg_min(days_from_dob, dos) AS days_to_first_nb_claim,
       min(days_from_dob) FILTER (code_type = 'CPT') AS days_to_first_nb_cpt,
       min(days_from_dob) FILTER (code_type = 'ICD-10-CM') AS days_to_first_nb_dx,
       count(DISTINCT clm_id) AS n_nb_claims
FROM newborn_code_hits
WHERE dos >= dob
GROUP BY ALL
