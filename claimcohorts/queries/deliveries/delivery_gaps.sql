-- uses: delivery_intervals
SELECT least(days, 1825) AS gap_days, count(*) AS n, days <= 365 AS in_first_year
FROM delivery_intervals
WHERE series = 'All episodes'
GROUP BY ALL
