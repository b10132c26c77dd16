-- uses: infants_by_group
SELECT birth_year, count(*) AS n_spine, count(plan) AS n_ever_enrolled,
       count(*) FILTER (days_to_enroll <= 360) AS n_enrolled_in_window,
       count(*) FILTER (days_to_enroll <= 360 AND nb_claim_30d = 1) AS n_with_nb_claim,
       n_enrolled_in_window / n_spine AS pct_enrolled,
       n_with_nb_claim / nullif(n_enrolled_in_window, 0) AS pct_claim
FROM infants_by_group
WHERE ins = 'Total'
GROUP BY birth_year
