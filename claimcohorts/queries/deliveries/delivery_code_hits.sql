-- uses: trimmed_matches
SELECT DISTINCT pers_id, clm_id, code, code_type, baby_count
FROM trimmed_matches WHERE tab = 'delivery' AND kind = 'diagnosis'
UNION ALL BY NAME
SELECT pers_id, clm_id, code, code_type, dos AS line_dos_from, dos_thru AS line_dos_thru
FROM trimmed_matches WHERE tab = 'delivery' AND code_type = 'CPT'
