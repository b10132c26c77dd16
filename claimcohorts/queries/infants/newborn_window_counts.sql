-- uses: infant_records
SELECT birth_year, ins, count(*) AS n_infants,
       count(*) FILTER (days_to_first_nb_claim <= 7) AS n_nb_7d,
       count(*) FILTER (days_to_first_nb_claim <= 30) AS n_nb_30d,
       count(*) FILTER (days_to_first_nb_claim <= 60) AS n_nb_60d,
       count(*) FILTER (days_to_first_nb_claim <= 90) AS n_nb_90d
FROM infant_records
WHERE days_to_enroll <= 365
GROUP BY ALL
