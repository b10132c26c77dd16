-- uses: staged_newborn_hits, yearly_payers
SELECT year, ins, pers_id, CAST(payor_code AS VARCHAR) AS payor_code
FROM staged_newborn_hits JOIN yearly_payers USING (pers_id, year)
WHERE age < 1 AND year BETWEEN 2019 AND 2024
