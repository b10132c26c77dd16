-- uses: delivery_code_hits, delivery_claim_spans, dated_persons
WITH aged AS (
    SELECT * EXCLUDE (n_lines), CAST(year(age(dos_from, dob)) AS INTEGER) AS age_at_dos
    FROM delivery_code_hits JOIN delivery_claim_spans USING (pers_id, clm_id) LEFT JOIN dated_persons USING (pers_id)
)
SELECT *,
       CASE WHEN dob IS NULL THEN 'unknown'
            WHEN pers_id IN (SELECT pers_id FROM aged WHERE age_at_dos BETWEEN 12 AND 50) THEN 'in range'
       END AS age_status
FROM aged
