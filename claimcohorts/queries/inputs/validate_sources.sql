WITH checks(table_name, check_name, n_rows, n_failed) AS (
              SELECT 'medical_adj', 'null_id', count(*), count(*) FILTER (pers_id IS NULL OR clm_id IS NULL)
              FROM medical_adj
    UNION ALL SELECT 'medical_adj', 'undated', count(*), count(*) - count(dos_from) FROM medical_adj
    UNION ALL SELECT 'medical_adj', 'reversed_service', count(*), count(*) FILTER (dos_thru < dos_from) FROM medical_adj
    UNION ALL SELECT 'medical_adj', 'reversed_stay', count(*), count(*) FILTER (discharge_dt < admit_dt)
              FROM medical_adj
    UNION ALL SELECT 'med_dx', 'null_id', count(*), count(*) FILTER (pers_id IS NULL OR clm_id IS NULL) FROM med_dx
    UNION ALL SELECT 'med_dx', 'undated', count(*), count(*) - count(dos) FROM med_dx
    UNION ALL SELECT 'med_dx', 'no_lines', (SELECT count(*) FROM med_dx), count(*)
              FROM med_dx ANTI JOIN medical_adj USING (pers_id, clm_id)
              WHERE pers_id IS NOT NULL AND clm_id IS NOT NULL
    UNION ALL SELECT 'agg_yrmon_plan', 'bad_month', count(*),
                     count(*) FILTER (NOT regexp_full_match(CAST(yrmon AS VARCHAR), '\d{4}(0[1-9]|1[0-2])'))
              FROM agg_yrmon_plan
    UNION ALL SELECT 'agg_yrmon_plan', 'repeated_key', count(*),
                     count(*) - count(DISTINCT row(pers_id, yrmon, prim_med_plan))
              FROM agg_yrmon_plan
    UNION ALL SELECT 'dob', 'repeated_key', count(*), count(*) - count(DISTINCT row(pers_id)) FROM dob
    UNION ALL SELECT 'agg_yr_plan', 'repeated_key', count(*), count(*) - count(DISTINCT row(pers_id, yr))
              FROM agg_yr_plan
    UNION ALL SELECT 'codelists', 'repeated_key', count(*), count(*) - count(DISTINCT row(tab, code_type, code))
              FROM codelists
    UNION ALL SELECT 'submitter_info', 'repeated_key', count(*), count(*) - count(DISTINCT row(payor_code))
              FROM submitter_info
    UNION ALL SELECT 'vital_stats', 'repeated_key', count(*), count(*) - count(DISTINCT row(year)) FROM vital_stats
)
SELECT * FROM checks
