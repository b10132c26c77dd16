-- uses: dated_persons
SELECT pers_id, dob, CAST(year(dob) AS INTEGER) AS birth_year
FROM dated_persons WHERE mult_dob = 0 AND year(dob) >= 2019
