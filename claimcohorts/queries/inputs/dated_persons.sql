SELECT pers_id, min(dob_derv) AS dob, max(ifnull(mult_dob, 0)) FILTER (dob_derv IS NOT NULL) AS mult_dob
FROM dob
GROUP BY ALL
HAVING count(dob_derv) > 0
