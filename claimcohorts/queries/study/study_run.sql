-- uses: load_birth_benchmark, delivery_code_hits, delivery_claim_spans, delivery_qualified_hits
-- uses: delivery_episode_labels, delivery_episode_summary, delivery_episodes, infant_spine, coverage_segments
-- uses: infant_coverage_pick, newborn_code_hits, newborn_claim_timing, any_claim_timing, infant_records
-- uses: delivery_stage_counts, newborn_stage_counts, simple_delivery_counts, simple_newborn_counts
-- uses: submitter_newborn_counts, vital_comparison, overall_comparison
WITH sizes(table_name, n_rows, n_persons) AS (
              SELECT 'load_birth_benchmark', count(*), NULL FROM load_birth_benchmark
    UNION ALL SELECT 'delivery_code_hits', count(*), count(DISTINCT pers_id) FROM delivery_code_hits
    UNION ALL SELECT 'delivery_claim_spans', count(*), count(DISTINCT pers_id) FROM delivery_claim_spans
    UNION ALL SELECT 'delivery_qualified_hits', count(*), count(DISTINCT pers_id) FROM delivery_qualified_hits
    UNION ALL SELECT 'delivery_episode_labels', count(*), count(DISTINCT pers_id) FROM delivery_episode_labels
    UNION ALL SELECT 'delivery_episode_summary', count(*), count(DISTINCT pers_id) FROM delivery_episode_summary
    UNION ALL SELECT 'delivery_episodes', count(*), count(DISTINCT pers_id) FROM delivery_episodes
    UNION ALL SELECT 'infant_spine', count(*), count(DISTINCT pers_id) FROM infant_spine
    UNION ALL SELECT 'coverage_segments', count(*), count(DISTINCT pers_id) FROM coverage_segments
    UNION ALL SELECT 'infant_coverage_pick', count(*), count(DISTINCT pers_id) FROM infant_coverage_pick
    UNION ALL SELECT 'newborn_code_hits', count(*), count(DISTINCT pers_id) FROM newborn_code_hits
    UNION ALL SELECT 'newborn_claim_timing', count(*), count(DISTINCT pers_id) FROM newborn_claim_timing
    UNION ALL SELECT 'any_claim_timing', count(*), count(DISTINCT pers_id) FROM any_claim_timing
    UNION ALL SELECT 'infant_records', count(*), count(DISTINCT pers_id) FROM infant_records
    UNION ALL SELECT 'delivery_stage_counts', count(*), NULL FROM delivery_stage_counts
    UNION ALL SELECT 'newborn_stage_counts', count(*), NULL FROM newborn_stage_counts
    UNION ALL SELECT 'simple_delivery_counts', count(*), NULL FROM simple_delivery_counts
    UNION ALL SELECT 'simple_newborn_counts', count(*), NULL FROM simple_newborn_counts
    UNION ALL SELECT 'submitter_newborn_counts', count(*), NULL FROM submitter_newborn_counts
    UNION ALL SELECT 'vital_comparison', count(*), NULL FROM vital_comparison
    UNION ALL SELECT 'overall_comparison', count(*), NULL FROM overall_comparison
)
SELECT * FROM sizes
