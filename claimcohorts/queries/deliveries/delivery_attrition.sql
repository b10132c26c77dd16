-- uses: delivery_code_hits, delivery_claim_spans, delivery_qualified_hits, delivery_episode_summary, delivery_episodes
WITH steps(step_num, step, n_persons) AS (
              SELECT 1, '1. Delivery code hits (any age, incl. infant claims)', count(DISTINCT pers_id)
              FROM delivery_code_hits
    UNION ALL SELECT 2, '2. Joined to claim dates in medical_adj', count(DISTINCT pers_id) FROM delivery_claim_spans
    UNION ALL SELECT 3, '3. Age 12-50 at service, or no DOB on file', count(DISTINCT pers_id)
              FROM delivery_qualified_hits
    UNION ALL SELECT 4, '4. Collapsed into an episode', count(DISTINCT pers_id) FROM delivery_episode_summary
    UNION ALL SELECT 5, '5. Episode dated within the analysis years', count(DISTINCT pers_id) FROM delivery_episodes
)
SELECT *,
       (SELECT n_persons FROM steps previous WHERE previous.step_num = s.step_num - 1) - n_persons AS dropped,
       n_persons / (SELECT nullif(n_persons, 0) FROM steps WHERE step_num = 1) AS pct_kept
FROM steps s
