-- uses: delivery_episodes, plan_payers
WITH months AS (
    SELECT pers_id, yrmon // 100 * 12 + yrmon % 100 AS month, coalesce(min(payer), 'Other') AS ins
    FROM agg_yrmon_plan LEFT JOIN plan_payers USING (prim_med_plan)
    WHERE prim_med_plan IS NOT NULL AND yrmon BETWEEN 100001 AND 999912 AND yrmon % 100 BETWEEN 1 AND 12
    GROUP BY ALL
), edges AS (
    SELECT m.*, earlier.month IS NULL AS starts_spell, later.month IS NULL AS ends_spell,
           later.ins IS DISTINCT FROM m.ins AS ends_payer
    FROM months m
    LEFT JOIN months earlier ON earlier.pers_id = m.pers_id AND earlier.month = m.month - 1
    LEFT JOIN months later ON later.pers_id = m.pers_id AND later.month = m.month + 1
), deliveries AS (
    SELECT DISTINCT pers_id, episode_id, delivery_dt, year(delivery_dt) * 12 + month(delivery_dt) AS month
    FROM delivery_episodes
), spells AS (
    SELECT m.pers_id, m.month, m.ins,
           max(e.month) FILTER (e.starts_spell AND e.month <= m.month) AS spell_start,
           min(e.month) FILTER (e.ends_spell AND e.month >= m.month) AS spell_end,
           min(e.month) FILTER (e.ends_payer AND e.month >= m.month) AS payer_end
    FROM months m SEMI JOIN deliveries USING (pers_id, month) JOIN edges e USING (pers_id)
    GROUP BY ALL
), followed AS (
    SELECT s.*, arg_min(n.ins, n.month) AS next_ins, min(n.month) AS next_month
    FROM spells s LEFT JOIN months n ON n.pers_id = s.pers_id AND n.month > s.payer_end
    GROUP BY ALL
)
SELECT pers_id, episode_id, delivery_dt, coalesce(ins, 'Not Enrolled') AS ins,
       CAST(month - spell_start AS INTEGER) AS months_before,
       CAST(spell_end - month AS INTEGER) AS months_after,
       spell_end = (SELECT max(month) FROM months) AS censored,
       CAST(payer_end - month AS INTEGER) AS months_same_payer,
       next_ins,
       CAST(next_month - payer_end - 1 AS INTEGER) AS gap_months
FROM deliveries LEFT JOIN followed USING (pers_id, month)
