-- uses: flagged_codes, listed_codes
WITH entries AS (
    SELECT kind, code AS billed, code_type, baby_count FROM listed_codes WHERE tab = 'delivery' AND kind = 'diagnosis'
    UNION ALL
    SELECT DISTINCT kind, code, 'CPT/ICD-10-PCS', NULL FROM listed_codes WHERE tab = 'delivery' AND kind = 'procedure'
)
SELECT pers_id, year, dos, clm_id, billed AS code, code_type, baby_count, dob_derv, mult_dob, n_dobs, has_dob,
       has_mult_dob,
       CAST(year(age(dos, dob_derv)) AS INTEGER) AS age_at_dos,
       if(has_dob, age_at_dos BETWEEN 12 AND 50, false) AS age_ok
FROM flagged_codes JOIN entries USING (kind, billed)
