-- uses: delivery_episodes
SELECT delivery_year AS year, payer AS ins, count(*) AS n_episodes_ep, CAST(sum(baby_count) AS BIGINT) AS n_babies_ep
FROM delivery_episodes, unnest([replace(ins, 'Not Enrolled', 'Other'), 'Total']) AS payers(payer)
GROUP BY ALL
