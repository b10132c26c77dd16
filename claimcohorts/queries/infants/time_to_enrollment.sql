-- uses: infant_coverage_pick
SELECT ins, days_to_enroll // 30 * 30 AS bin, count(*) AS n
FROM infant_coverage_pick
WHERE birth_year BETWEEN 2019 AND 2024 AND days_to_enroll <= 360
GROUP BY ALL
