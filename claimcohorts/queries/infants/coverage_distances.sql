-- uses: infant_spine, coverage_segments, plan_payers
SELECT * EXCLUDE (prim_med_plan, payer), ifnull(payer, 'Other') AS ins,
       CAST(if(dob BETWEEN seg_start AND seg_end, 0, least(abs(dob - seg_start), abs(dob - seg_end))) AS INTEGER)
           AS days_from_dob,
       CAST(seg_start < dob AS INTEGER) AS starts_before_dob
FROM infant_spine JOIN coverage_segments USING (pers_id) LEFT JOIN plan_payers ON prim_med_plan = plan
