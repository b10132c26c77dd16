-- uses: infant_spine
-- Within a run, a month minus its rank among the plan's months stays the same.
WITH months AS (
    SELECT pers_id, prim_med_plan AS plan, age, CAST(try_strptime(yrmon || '01', '%Y%m%d') AS DATE) AS month
    FROM agg_yrmon_plan SEMI JOIN infant_spine USING (pers_id)
    WHERE yrmon BETWEEN 201801 AND 999912
), runs AS (
    SELECT *, month - to_months(CAST(dense_rank() OVER (PARTITION BY pers_id, plan ORDER BY month) AS INTEGER)) AS run
    FROM months
    WHERE plan IS NOT NULL AND month IS NOT NULL
)
SELECT pers_id, plan, rank() OVER (PARTITION BY pers_id, plan ORDER BY run) AS seg_id,
       min(month) AS seg_start, last_day(max(month)) AS seg_end, count(*) AS n_months, min(age) AS min_age_in_seg
FROM runs
GROUP BY pers_id, plan, run
