-- uses: delivery_episodes
WITH lengths AS (
    SELECT unnest(['LOS (discharge - admit)', 'CPT span (max - min)', 'Episode length']) AS measure,
           unnest([discharge_dt - admit_dt, cpt_dos_max - cpt_dos_min, ifnull(episode_len_days, 21)]) AS length
    FROM delivery_episodes
), counts AS (
    SELECT measure, CAST(least(length, 21) AS INTEGER) AS days, count(*) AS n
    FROM lengths WHERE length IS NOT NULL GROUP BY ALL
)
SELECT *, n / sum(n) OVER (PARTITION BY measure) AS pct FROM counts QUALIFY days >= 0
