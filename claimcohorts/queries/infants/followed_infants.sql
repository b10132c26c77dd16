-- uses: infants_by_group
SELECT ins, greatest(seg_start - dob, 0) AS entry, any_claim_time AS exit, any_claim_event = 1 AS had_claim
FROM infants_by_group
WHERE days_to_enroll <= 360 AND dob <= claims_thru
