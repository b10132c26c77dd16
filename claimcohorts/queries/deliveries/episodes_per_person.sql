-- uses: delivery_episodes
WITH units(grain, episodes, listed) AS (
              SELECT 'person', count(*), 15 FROM delivery_episodes GROUP BY pers_id
    UNION ALL SELECT 'person_year', count(*), 6 FROM delivery_episodes GROUP BY pers_id, delivery_year
    UNION ALL SELECT 'person_top_coded', least(count(*), 6), 6 FROM delivery_episodes GROUP BY pers_id
)
SELECT grain, episodes || if(grain = 'person_top_coded' AND episodes = 6, '+', '') AS n_ep,
       count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY grain) AS pct
FROM units
GROUP BY grain, episodes, listed
QUALIFY rank() OVER (PARTITION BY grain ORDER BY episodes) <= listed
