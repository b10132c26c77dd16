SELECT pers_id, count(*) AS n_lines, CAST(sum(count(*)) OVER () AS BIGINT) AS n_total
FROM medical_adj
WHERE pers_id IS NOT NULL
GROUP BY pers_id
QUALIFY 1000 * n_lines >= n_total
