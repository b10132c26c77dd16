-- uses: stage_effects, load_birth_benchmark
WITH measures(measure, year, ins, n) AS (
              SELECT 'mothers', year, ins, n_persons FROM stage_effects WHERE stage_num = 3 AND cohort = 'Deliveries'
    UNION ALL SELECT 'babies', year, ins, n_babies FROM stage_effects WHERE stage_num = 3 AND cohort = 'Deliveries'
    UNION ALL SELECT 'newborns', year, ins, n_persons FROM stage_effects WHERE stage_num = 3 AND cohort = 'Newborns'
)
SELECT *, n - vital_n AS diff, diff / nullif(vital_n, 0) AS pct_diff
FROM measures LEFT JOIN load_birth_benchmark USING (year, ins)
