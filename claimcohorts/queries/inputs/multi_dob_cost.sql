SELECT count(*) AS n_dob_persons, count(*) FILTER (mult_dob = 1) AS n_multi_dob FROM dob WHERE year(dob_derv) >= 2019
