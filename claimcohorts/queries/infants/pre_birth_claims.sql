-- uses: newborn_code_hits
SELECT ifnull(code_type, 'Total') AS code_type,
       count(*) AS n_rows, count(DISTINCT pers_id) AS n_persons, count(*) FILTER (dos < dob) AS n_pre_dob
FROM newborn_code_hits
GROUP BY ROLLUP (code_type)
