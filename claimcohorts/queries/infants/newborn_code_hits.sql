-- uses: infant_spine, trimmed_matches
WITH matches AS (
    SELECT pers_id, dob, birth_year, clm_id, dos, code, code_type, CAST(dos - dob AS INTEGER) AS days_from_dob
    FROM infant_spine JOIN trimmed_matches USING (pers_id)
    WHERE tab = 'newborn'
)
SELECT DISTINCT * FROM matches WHERE code_type = 'ICD-10-CM'
UNION ALL
SELECT * FROM matches WHERE code_type = 'CPT'
