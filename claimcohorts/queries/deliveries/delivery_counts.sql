-- uses: delivery_episodes
WITH mothers AS (
    SELECT delivery_year AS year, unnest([replace(max(ins), 'Not Enrolled', 'Other'), 'Total']) AS payer,
           max(baby_count) AS babies, count(*) AS episodes
    FROM delivery_episodes
    GROUP BY delivery_year, pers_id
)
SELECT year, payer AS ins, count(*) AS n_mothers,
       CAST(sum(babies) AS BIGINT) AS n_babies, CAST(sum(episodes) AS BIGINT) AS n_episodes
FROM mothers
GROUP BY ALL
