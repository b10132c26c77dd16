SELECT pers_id, min(dob_derv) AS dob_derv, max(ifnull(mult_dob, 0)) AS mult_dob,
       CAST(max(if(len(dobs) > 0, len(dobs), 1)) AS INTEGER) AS n_dobs
FROM dob
GROUP BY ALL
