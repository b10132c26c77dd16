-- uses: infants_by_group
SELECT birth_year AS year, ins, count(*) AS n_enrolled_in_window,
       count(*) FILTER (days_to_first_nb_claim <= 30) AS n_nb_claim, n_nb_claim AS n_nb_claim_30d,
       count(*) FILTER (days_to_first_any_claim <= 30) AS n_any_30d,
       count(*) FILTER (days_to_first_any_claim <= 60) AS n_any_60d,
       count(*) FILTER (days_to_first_any_claim <= 90) AS n_any_90d,
       avg(nb_claim_30d) AS pct_nb_claim, pct_nb_claim AS pct_nb_claim_30d,
       avg(any_claim_30d) AS pct_any_30d, avg(any_claim_60d) AS pct_any_60d, avg(any_claim_90d) AS pct_any_90d
FROM infants_by_group
WHERE days_to_enroll <= 360
GROUP BY birth_year, ins
