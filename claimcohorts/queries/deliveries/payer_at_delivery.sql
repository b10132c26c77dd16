-- uses: delivery_episodes, plan_payers
WITH episodes AS (
    SELECT delivery_year AS year, max(ins) AS ins_year,
           coalesce(min(payer), if(count(m.prim_med_plan) > 0, 'Other', 'Not Enrolled')) AS ins_month
    FROM delivery_episodes e
    LEFT JOIN agg_yrmon_plan m ON m.pers_id = e.pers_id AND m.yrmon = CAST(strftime(delivery_dt, '%Y%m') AS BIGINT)
    LEFT JOIN plan_payers p ON p.prim_med_plan = m.prim_med_plan
    GROUP BY e.pers_id, episode_id, delivery_year
)
SELECT year, ins_year, ins_month, count(*) AS n_episodes,
       count(*) / sum(count(*)) OVER (PARTITION BY year, ins_year) AS pct
FROM episodes
GROUP BY year, ins_year, ins_month
