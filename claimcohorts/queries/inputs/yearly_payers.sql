-- uses: plan_payers
SELECT pers_id, yr AS year, age, prim_med_plan,
       if(prim_med_plan IS NULL, 'Not Enrolled', coalesce(payer, 'Other')) AS ins
FROM agg_yr_plan LEFT JOIN plan_payers USING (prim_med_plan)
