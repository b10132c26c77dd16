-- uses: pooled_any_claim, first_claim_step_series, delivery_attrition, episode_date_source
-- uses: duration_distributions, duration_summary, procedure_position, episodes_per_person, delivery_gaps
-- uses: delivery_gap_bands, delivery_gaps_by_source
WITH cells(table_no, table_name, row_key) AS (
    SELECT 1, 'Any Claim Pooled', concat_ws('|', ins, window_days), column_name, value
    FROM pooled_any_claim UNPIVOT INCLUDE NULLS (value FOR column_name IN (n_enrolled_in_window, n, pct))
    UNION ALL
    SELECT 2, 'First Claim Curve', concat_ws('|', ins, t), column_name, value
    FROM first_claim_step_series UNPIVOT INCLUDE NULLS (value FOR column_name IN (surv, cuminc, y))
    UNION ALL
    SELECT 3, 'Attrition', concat_ws('|', step_num), column_name, value
    FROM delivery_attrition UNPIVOT INCLUDE NULLS (value FOR column_name IN (n_persons, dropped, pct_kept))
    UNION ALL
    SELECT 4, 'Date Source', concat_ws('|', year), column_name, value
    FROM episode_date_source UNPIVOT INCLUDE NULLS (value FOR column_name IN (cpt, diagnosis, pct_cpt))
    UNION ALL
    SELECT 5, 'Durations', concat_ws('|', measure, days), column_name, value
    FROM duration_distributions UNPIVOT INCLUDE NULLS (value FOR column_name IN (n, pct))
    UNION ALL
    SELECT 6, 'Duration Summary', concat_ws('|', measure), column_name, value
    FROM duration_summary UNPIVOT INCLUDE NULLS (value FOR column_name IN (n_episodes, pct_0_days, pct_le_3, pct_ge_7))
    UNION ALL
    SELECT 7, 'Procedure Position', concat_ws('|', position), column_name, value
    FROM procedure_position UNPIVOT INCLUDE NULLS (value FOR column_name IN (n_episodes, pct))
    UNION ALL
    SELECT 8, 'Episodes per Person', concat_ws('|', grain, n_ep), column_name, value
    FROM episodes_per_person UNPIVOT INCLUDE NULLS (value FOR column_name IN (n, pct))
    UNION ALL
    SELECT 9, 'Gaps', concat_ws('|', gap_days), column_name, value
    FROM delivery_gaps UNPIVOT INCLUDE NULLS (value FOR column_name IN (n))
    UNION ALL
    SELECT 10, 'Gap Bands', concat_ws('|', band_no), column_name, value
    FROM delivery_gap_bands UNPIVOT INCLUDE NULLS (value FOR column_name IN (n_intervals, pct))
    UNION ALL
    SELECT 11, 'Gaps by Source', concat_ws('|', series, bin), column_name, value
    FROM delivery_gaps_by_source UNPIVOT INCLUDE NULLS (value FOR column_name IN (n, pct))
)
SELECT *, contains(column_name, 'pct') AS is_proportion FROM cells
