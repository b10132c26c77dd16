-- uses: cohort_hits
SELECT cohort, code_type, has_dob, has_mult_dob, qualifies, count(*) AS n_hits, count(DISTINCT pers_id) AS n_persons
FROM cohort_hits
GROUP BY ALL
