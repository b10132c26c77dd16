-- uses: delivery_episodes
SELECT delivery_year AS year, count(cpt_dos_min) AS cpt, count(*) - cpt AS diagnosis, cpt / count(*) AS pct_cpt
FROM delivery_episodes
GROUP BY delivery_year
