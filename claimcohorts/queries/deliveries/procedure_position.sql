-- uses: delivery_episodes
WITH counts AS (
    SELECT 'CPT ' || if(cpt_dos_min < admit_dt, 'before admission',
                        if(cpt_dos_min > discharge_dt, 'after discharge', 'within the stay')) AS position,
           count(*) AS n_episodes
    FROM delivery_episodes
    WHERE list_count([admit_dt, discharge_dt, cpt_dos_min]) = 3
    GROUP BY ALL
)
SELECT *, n_episodes / sum(n_episodes) OVER () AS pct FROM counts
