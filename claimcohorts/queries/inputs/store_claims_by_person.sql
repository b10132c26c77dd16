-- uses: billed_codes
SELECT pers_id,
       count(*) FILTER (kind = 'procedure') AS n_lines,
       count(*) FILTER (kind = 'diagnosis') AS n_dx,
       count(DISTINCT clm_id) AS n_claims,
       min(dos) FILTER (kind = 'procedure') AS first_dos,
       max(dos) FILTER (kind = 'procedure') AS last_dos
FROM billed_codes
GROUP BY ALL
