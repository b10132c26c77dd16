SELECT CAST(year AS INTEGER) AS year,
       unnest(['Medicaid', 'Commercial', 'Other', 'Total']) AS ins,
       unnest([medicaid, private_insurance, CAST(self_pay AS BIGINT) + other + unknown_or_not_stated, total]) AS vital_n
FROM vital_stats
WHERE year BETWEEN 2019 AND 2025
