-- uses: billed_codes, listed_codes
WITH entries AS (
    SELECT DISTINCT tab, code_type, trim(code, ' ') AS code, kind
    FROM listed_codes WHERE tab IS NOT NULL AND code IS NOT NULL
)
SELECT tab, code_type, code,
       count(billed) AS n_rows, count(*) FILTER (billed != code) AS n_padded, count(DISTINCT pers_id) AS n_persons
FROM entries e LEFT JOIN billed_codes b ON b.kind = e.kind AND trim(b.billed, ' ') = e.code
GROUP BY ALL
