-- uses: cohort_hits
SELECT cohort, code_type, code, count(*) AS n_hits, count(DISTINCT pers_id) AS n_persons,
       count(*) FILTER (qualifies) AS n_qualifying, n_qualifying / n_hits AS pct_qualifying
FROM cohort_hits
GROUP BY cohort, code_type, code
