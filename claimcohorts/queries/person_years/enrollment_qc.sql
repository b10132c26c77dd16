-- uses: cohort_stage_counts
SELECT cohort, year, stage_num, stage, CAST(sum(c.n_persons) AS BIGINT) AS n_persons,
       CAST(sum(if(ins = 'Not Enrolled', c.n_persons, 0)) AS BIGINT) AS n_not_enrolled,
       n_not_enrolled / nullif(sum(c.n_persons), 0) AS pct_not_enrolled,
       CAST(sum(c.n_claims) AS BIGINT) AS n_claims,
       CAST(sum(if(ins = 'Not Enrolled', c.n_claims, 0)) AS BIGINT) AS n_claims_not_enrolled
FROM cohort_stage_counts c
GROUP BY cohort, year, stage_num, stage
