-- uses: delivery_intervals
SELECT series, days // 7 * 7 AS bin, count(*) AS n, count(*) / any_value(n_in_series) AS pct
FROM (SELECT *, count(*) OVER (PARTITION BY series) AS n_in_series FROM delivery_intervals)
WHERE days <= 365
GROUP BY ALL
