-- uses: billed_codes, person_dob
SELECT *, dob_derv IS NOT NULL AS has_dob, (mult_dob = 1) IS TRUE AS has_mult_dob
FROM billed_codes LEFT JOIN person_dob USING (pers_id)
