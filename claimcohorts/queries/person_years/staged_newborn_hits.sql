-- uses: flagged_codes, listed_codes
WITH entries AS (
    SELECT DISTINCT kind, code AS billed, code_type
    FROM listed_codes WHERE tab = 'newborn' AND code_type != 'ICD-10-PCS'
)
SELECT pers_id, year, dos, clm_id, billed AS code, code_type, payor_code, dob_derv, mult_dob, n_dobs, has_dob,
       has_mult_dob,
       CAST(dos - dob_derv AS INTEGER) AS days_from_dob,
       if(has_dob, days_from_dob BETWEEN -7 AND 7, false) AS in_dob_window
FROM flagged_codes JOIN entries USING (kind, billed)
