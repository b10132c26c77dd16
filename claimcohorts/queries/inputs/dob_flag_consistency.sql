SELECT ifnull(mult_dob, 0) AS mult_dob, CAST(if(len(dobs) > 0, len(dobs), 1) AS INTEGER) AS n_dobs, count(*) AS n
FROM dob
GROUP BY ALL
