SELECT 'diagnosis' AS kind, dx AS billed, pers_id, clm_id, yr AS year, payor_code, dos, NULL AS dos_thru FROM med_dx
UNION ALL
SELECT 'procedure', proc_cd, pers_id, clm_id, yr, payor_code, dos_from, dos_thru FROM medical_adj
