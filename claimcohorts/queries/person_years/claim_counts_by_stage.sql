-- uses: stage_effects
SELECT cohort, year, stage_num, stage, n_claims, n_claims_drop, n_claims_pct_of_base, n_code_hits, n_persons,
       n_claims / nullif(n_persons, 0) AS claims_per_person
FROM stage_effects
WHERE ins = 'Total'
