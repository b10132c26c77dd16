-- uses: duration_distributions
SELECT measure, CAST(sum(n) AS BIGINT) AS n_episodes,
       sum(if(days = 0, n, 0)) / sum(n) AS pct_0_days,
       sum(if(days <= 3, n, 0)) / sum(n) AS pct_le_3,
       sum(if(days >= 7, n, 0)) / sum(n) AS pct_ge_7
FROM duration_distributions
GROUP BY measure
