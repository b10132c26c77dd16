-- uses: infants_by_group
SELECT ins, window_days, count(*) AS n_enrolled_in_window,
       count(*) FILTER (days_to_first_any_claim <= window_days) AS n, n / count(*) AS pct
FROM infants_by_group, unnest([30, 60, 90]) AS windows(window_days)
WHERE days_to_enroll <= 360 AND birth_year <= 2024 AND ins != 'Other'
GROUP BY ins, window_days
