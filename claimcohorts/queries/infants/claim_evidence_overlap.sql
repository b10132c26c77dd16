-- uses: infants_by_group
SELECT birth_year AS year, ins, nb_claim_30d = 1 AS has_newborn_claim, any_claim_30d = 1 AS has_any_claim,
       count(*) AS n_infants, count(*) / sum(count(*)) OVER (PARTITION BY birth_year, ins) AS pct
FROM infants_by_group
WHERE days_to_enroll <= 360
GROUP BY birth_year, ins, nb_claim_30d, any_claim_30d
