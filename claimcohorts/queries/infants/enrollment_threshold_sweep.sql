-- uses: infant_records
SELECT CAST(m AS INTEGER) AS months, birth_year, count(*) FILTER (days_to_enroll <= 30 * m) AS n_enrolled,
       count(*) AS n_spine, (2000 * n_enrolled + n_spine) // (2 * n_spine) / 10 AS pct_enrolled
FROM infant_records, range(1, 13) AS windows(m)
GROUP BY m, birth_year
