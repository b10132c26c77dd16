-- uses: enrollment_sensitivity
SELECT birth_year, ins, n_spine,
       max(n_enrolled) FILTER (months = 1) AS n_1mo, max(n_enrolled) FILTER (months = 3) AS n_3mo,
       max(n_enrolled) FILTER (months = 6) AS n_6mo, max(n_enrolled) FILTER (months = 12) AS n_12mo
FROM enrollment_sensitivity
GROUP BY ALL
