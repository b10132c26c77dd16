-- uses: infants_by_group
SELECT * REPLACE (CAST(birth_year AS VARCHAR) AS birth_year) FROM infants_by_group
UNION ALL
SELECT * REPLACE ('2019-2024' AS birth_year) FROM infants_by_group WHERE birth_year <= 2024
