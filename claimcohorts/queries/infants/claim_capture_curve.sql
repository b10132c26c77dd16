-- uses: infants_by_group
SELECT DISTINCT ins, days_to_first_nb_claim AS days,
       count(*) OVER (PARTITION BY ins, days_to_first_nb_claim) AS n, count(*) OVER (PARTITION BY ins) AS n_enrolled,
       cume_dist() OVER (PARTITION BY ins ORDER BY days_to_first_nb_claim NULLS LAST) AS cum_pct
FROM infants_by_group
WHERE days_to_enroll <= 360 AND birth_year <= 2024
QUALIFY days <= 120
