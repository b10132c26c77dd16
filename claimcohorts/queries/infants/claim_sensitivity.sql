-- uses: infants_by_period
SELECT birth_year, ins, CAST(m AS INTEGER) AS months, claim_window,
       count(*) FILTER (days_to_enroll <= 30 * m) AS n_enrolled,
       count(*) FILTER (days_to_enroll <= 30 * m AND days_to_first_nb_claim <= claim_window) AS n_with_claim,
       n_with_claim / nullif(n_enrolled, 0) AS pct_with_claim
FROM infants_by_period, range(1, 13) AS enrollment_windows(m), unnest([7, 30, 60, 90]) AS claim_windows(claim_window)
WHERE plan IS NOT NULL
GROUP BY birth_year, ins, m, claim_window
