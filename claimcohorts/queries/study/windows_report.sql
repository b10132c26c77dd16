-- uses: infant_cohort_summary, infant_claim_windows, delivery_counts, vital_comparison
WITH summary AS (
    FROM (SELECT * RENAME (birth_year AS row_key) FROM infant_cohort_summary)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (row_key))))
), windows AS (
    FROM (SELECT concat_ws('|', year, ins) AS row_key, * EXCLUDE (year, ins) FROM infant_claim_windows)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (row_key))))
), deliveries AS (
    FROM (SELECT concat_ws('|', year, ins) AS row_key, * EXCLUDE (year, ins) FROM delivery_counts)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (row_key))))
), compared AS (
    FROM (SELECT concat_ws('|', cohort, year, ins) AS row_key, * EXCLUDE (cohort, year, ins) FROM vital_comparison)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (row_key))))
), cells(table_no, table_name) AS (
              SELECT 1, 'Infant Cohort', *
              FROM summary WHERE column_name IN ('n_spine', 'n_enrolled_in_window', 'pct_enrolled')
    UNION ALL SELECT 2, 'Infant Claim Summary', * FROM summary WHERE column_name NOT IN ('n_spine', 'pct_enrolled')
    UNION ALL SELECT 3, 'Infant Counts', *
              FROM windows WHERE column_name IN ('n_enrolled_in_window', 'n_nb_claim', 'pct_nb_claim')
    UNION ALL SELECT 4, 'Any Claim Windows', * FROM windows WHERE NOT contains(column_name, 'nb_claim')
    UNION ALL SELECT 5, 'Infant Windows', * FROM windows WHERE column_name NOT IN ('n_nb_claim', 'pct_nb_claim')
    UNION ALL SELECT 6, 'Delivery Counts', * FROM deliveries
    UNION ALL SELECT 7, 'vs Vital Stats', * FROM compared
)
SELECT *, contains(column_name, 'pct_') AS is_proportion FROM cells
