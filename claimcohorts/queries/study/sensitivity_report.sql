-- uses: infant_waterfall, claim_sensitivity, enrollment_sensitivity, windows_report
WITH waterfall AS (
    FROM (SELECT CAST(birth_year AS VARCHAR) AS row_key, * EXCLUDE (birth_year) FROM infant_waterfall)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (row_key))))
), claim_grid AS (
    FROM (SELECT concat_ws('|', birth_year, ins, months, claim_window) AS row_key, COLUMNS('^(n|pct)_')
          FROM claim_sensitivity WHERE birth_year != '2019-2024')
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (row_key))))
), enrollment_grid AS (
    FROM (SELECT concat_ws('|', birth_year, ins, months) AS row_key, COLUMNS('^(n|pct)_')
          FROM enrollment_sensitivity WHERE birth_year != '2019-2024')
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (row_key))))
), shared AS (
    SELECT table_name, row_key, column_name, value FROM windows_report
), cells(table_no, table_name) AS (
              SELECT 1, 'Infant Waterfall', * FROM waterfall
    UNION ALL SELECT 2, * FROM shared WHERE table_name = 'Infant Counts'
    UNION ALL SELECT 3, 'Infant Windows', * FROM claim_grid
    UNION ALL SELECT 4, 'Enroll Windows', * FROM enrollment_grid
    UNION ALL SELECT 5, * FROM shared WHERE table_name = 'Delivery Counts'
    UNION ALL SELECT 6, * FROM shared WHERE table_name = 'vs Vital Stats'
)
SELECT *, contains(column_name, 'pct_') AS is_proportion FROM cells
