-- uses: infant_records
SELECT * FROM infant_records WHERE birth_year BETWEEN 2019 AND 2025
UNION ALL
SELECT * REPLACE ('Total' AS ins) FROM infant_records WHERE birth_year BETWEEN 2019 AND 2025
