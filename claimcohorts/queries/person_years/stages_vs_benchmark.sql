-- uses: stage_effects, load_birth_benchmark
SELECT cohort, stage_num, stage, year, ins, if(cohort = 'Deliveries', n_babies, n_persons) AS n,
       vital_n, n - vital_n AS diff, diff / nullif(vital_n, 0) AS pct_diff
FROM stage_effects LEFT JOIN load_birth_benchmark USING (year, ins)
