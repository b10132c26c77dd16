-- uses: episode_labels_by_gap
SELECT gap_days, pers_id, episode_id,
       min(dos_from) AS episode_start, max(dos_thru) AS episode_end,
       CAST(episode_end - episode_start AS INTEGER) AS episode_len_days,
       min(admit_dt) AS admit_dt, max(discharge_dt) AS discharge_dt,
       min(line_dos_from) FILTER (is_cpt) AS cpt_dos_min,
       max(line_dos_thru) FILTER (is_cpt) AS cpt_dos_max,
       min(dos_from) FILTER (NOT is_cpt) AS dx_dos_min,
       ifnull(cpt_dos_min, episode_start) AS delivery_dt,
       if(cpt_dos_min IS NULL, 'diagnosis', 'cpt') AS delivery_dt_src,
       max(ifnull(babies, 1)) AS baby_count, max(babies) AS baby_count_coded,
       count(*) AS n_code_rows, count(DISTINCT clm_id) AS n_claims,
       count(*) FILTER (is_cpt) AS n_cpt_rows, n_code_rows - n_cpt_rows AS n_dx_rows,
       dob, mult_dob, age_status, min(age_at_dos) AS age_at_delivery
FROM (SELECT * RENAME (baby_count AS babies), code_type = 'CPT' AS is_cpt FROM episode_labels_by_gap)
GROUP BY gap_days, pers_id, episode_id, dob, mult_dob, age_status
