-- uses: infants_by_period
WITH sized AS (
    SELECT *, count(*) FILTER (ins = 'Total') OVER (PARTITION BY birth_year) AS n_spine FROM infants_by_period
)
SELECT birth_year, ins, CAST(m AS INTEGER) AS months, n_spine,
       count(*) FILTER (days_to_enroll <= 30 * m) AS n_enrolled, n_enrolled / n_spine AS pct_of_spine,
       n_enrolled / nullif(count(*) FILTER (days_to_enroll <= 360), 0) AS pct_of_group_final
FROM sized, range(1, 13) AS windows(m)
WHERE plan IS NOT NULL
GROUP BY birth_year, ins, m, n_spine
