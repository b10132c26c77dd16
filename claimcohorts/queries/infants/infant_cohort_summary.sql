-- uses: infants_by_period
WITH periods AS (SELECT birth_year FROM infants_by_period UNION SELECT '2019-2024')
SELECT birth_year, count(pers_id) AS n_spine,
       count(*) FILTER (days_to_enroll <= 360) AS n_enrolled_in_window,
       count(*) FILTER (days_to_enroll <= 360 AND days_to_first_nb_claim <= 30) AS n_nb_claim,
       count(*) FILTER (days_to_enroll <= 360 AND days_to_first_any_claim <= 30) AS n_any_claim,
       n_enrolled_in_window / nullif(n_spine, 0) AS pct_enrolled,
       n_nb_claim / nullif(n_enrolled_in_window, 0) AS pct_nb_claim,
       n_any_claim / nullif(n_enrolled_in_window, 0) AS pct_any_claim
FROM periods LEFT JOIN (FROM infants_by_period WHERE ins = 'Total') USING (birth_year)
GROUP BY birth_year
