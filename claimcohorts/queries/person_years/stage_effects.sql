-- uses: cohort_stage_counts
WITH folded AS (
    SELECT cohort, year, payer AS ins, stage_num, stage, CAST(sum(COLUMNS('^n_.*')) AS BIGINT) AS "\0"
    FROM cohort_stage_counts, unnest([replace(ins, 'Not Enrolled', 'Other'), 'Total']) AS payers(payer)
    GROUP BY ALL
)
SELECT cohort, year, ins, this.stage_num, this.stage,
       this.n_persons, this.n_persons - previous.n_persons AS n_persons_drop,
       this.n_persons / nullif(base.n_persons, 0) AS n_persons_pct_of_base,
       this.n_babies, this.n_babies - previous.n_babies AS n_babies_drop,
       this.n_babies / nullif(base.n_babies, 0) AS n_babies_pct_of_base,
       this.n_babies_asis,
       this.n_claims, this.n_claims - previous.n_claims AS n_claims_drop,
       this.n_claims / nullif(base.n_claims, 0) AS n_claims_pct_of_base,
       this.n_code_hits
FROM folded this
LEFT JOIN (SELECT * REPLACE (stage_num + 1 AS stage_num) FROM folded) previous USING (cohort, year, ins, stage_num)
JOIN (FROM folded WHERE stage_num = 0) base USING (cohort, year, ins)
