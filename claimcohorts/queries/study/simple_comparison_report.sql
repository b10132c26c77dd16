-- uses: simple_delivery_counts, simple_newborn_counts, load_birth_benchmark
WITH measures(measure, year, ins, n) AS (
              SELECT 'mothers', year, ins, n_deliveries FROM simple_delivery_counts
    UNION ALL SELECT 'babies', year, ins, n_babies FROM simple_delivery_counts
    UNION ALL SELECT 'newborns', year, ins, n_newborns FROM simple_newborn_counts
), folded AS (
    SELECT measure, year, payer AS ins, CAST(sum(n) AS BIGINT) AS n
    FROM measures, unnest([replace(ins, 'Not Enrolled', 'Other'), 'Total']) AS payers(payer)
    GROUP BY ALL
)
SELECT *, n - vital_n AS diff, diff / nullif(vital_n, 0) AS pct_diff
FROM folded LEFT JOIN load_birth_benchmark USING (year, ins)
