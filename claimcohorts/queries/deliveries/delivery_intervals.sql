-- uses: delivery_episodes
WITH dates(series, pers_id, day) AS (
              SELECT 'All episodes', pers_id, delivery_dt FROM delivery_episodes
    UNION ALL SELECT 'CPT-dated only', pers_id, delivery_dt FROM delivery_episodes WHERE delivery_dt_src = 'cpt'
)
SELECT series, CAST(lead(day) OVER (PARTITION BY series, pers_id ORDER BY day) - day AS INTEGER) AS days
FROM dates
QUALIFY days IS NOT NULL
