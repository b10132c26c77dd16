-- uses: infant_spine, coverage_segments, infant_coverage_pick
-- uses: staged_delivery_hits, staged_delivery_person_years, staged_newborn_hits
WITH observed(profile, value) AS (
              SELECT 'ins', ins FROM infant_coverage_pick
    UNION ALL SELECT 'n_tied_at_min', n_tied_at_min FROM infant_coverage_pick
    UNION ALL SELECT 'birth_year', birth_year FROM infant_spine
    UNION ALL SELECT 'min_age_in_seg', min_age_in_seg FROM coverage_segments
    UNION ALL SELECT 'age_at_dos', age_at_dos FROM staged_delivery_hits
    UNION ALL SELECT 'baby_count', baby_count FROM staged_delivery_person_years
    UNION ALL SELECT 'days_from_dob', days_from_dob FROM staged_newborn_hits WHERE days_from_dob BETWEEN -30 AND 60
)
SELECT profile, value, count(*) AS n FROM observed GROUP BY ALL
