-- uses: coverage_distances
SELECT DISTINCT ON (pers_id)
       pers_id, dob, birth_year, plan, ins, seg_start, seg_end, n_months, min_age_in_seg,
       days_from_dob AS days_to_enroll, starts_before_dob,
       count(*) OVER (PARTITION BY pers_id) AS n_segments,
       count(*) OVER (PARTITION BY pers_id, days_from_dob) AS n_tied_at_min
FROM coverage_distances
ORDER BY days_from_dob, ins = 'Commercial' DESC, seg_start, n_months DESC, plan
