-- uses: delivery_counts, infant_claim_windows, load_birth_benchmark
WITH cohorts(cohort, year, ins, n) AS (
              SELECT 'Deliveries (babies)', year, ins, n_babies FROM delivery_counts
    UNION ALL SELECT 'Infants (30-day claim)', year, ins, n_nb_claim FROM infant_claim_windows
)
SELECT *, n - vital_n AS diff, diff / nullif(vital_n, 0) AS pct_diff
FROM cohorts LEFT JOIN load_birth_benchmark USING (year, ins)
