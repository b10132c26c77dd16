-- uses: infant_spine, infant_coverage_pick, newborn_claim_timing, any_claim_timing
WITH joined AS (
    SELECT *, days_to_first_nb_claim AS coded_day, days_to_first_any_claim AS any_day
    FROM infant_spine
    NATURAL LEFT JOIN infant_coverage_pick NATURAL LEFT JOIN newborn_claim_timing NATURAL LEFT JOIN any_claim_timing
)
SELECT pers_id, dob, birth_year,
       plan, ifnull(ins, 'Not Enrolled') AS ins, seg_start, seg_end, days_to_enroll, n_segments, n_tied_at_min,
       first_nb_claim_dt, days_to_first_nb_claim, days_to_first_nb_cpt, n_nb_claims,
       if(coded_day <= 7, 1, 0) AS nb_claim_7d, if(coded_day <= 30, 1, 0) AS nb_claim_30d,
       if(coded_day <= 60, 1, 0) AS nb_claim_60d, if(coded_day <= 90, 1, 0) AS nb_claim_90d,
       first_any_claim_dt, days_to_first_any_claim, n_any_claims_400d,
       if(any_day <= 7, 1, 0) AS any_claim_7d, if(any_day <= 30, 1, 0) AS any_claim_30d,
       if(any_day <= 60, 1, 0) AS any_claim_60d, if(any_day <= 90, 1, 0) AS any_claim_90d,
       DATE '2025-06-30' AS claims_thru,
       CAST(least(claims_thru - dob, 400) AS INTEGER) AS followup_days,
       if(any_day <= followup_days, 1, 0) AS any_claim_event,
       if(any_day <= followup_days, any_day, followup_days) AS any_claim_time
FROM joined
