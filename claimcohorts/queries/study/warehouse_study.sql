-- uses: delivery_episodes, infant_records
SELECT 'Deliveries (babies)' AS cohort, delivery_year AS year, pers_id,
       replace(max(ins), 'Not Enrolled', 'Other') AS ins, max(baby_count) AS n
FROM delivery_episodes GROUP BY delivery_year, pers_id
UNION ALL
SELECT 'Infants (30-day claim)', birth_year, pers_id, ins, 1
FROM infant_records WHERE birth_year BETWEEN 2019 AND 2025 AND days_to_enroll <= 360 AND nb_claim_30d = 1
