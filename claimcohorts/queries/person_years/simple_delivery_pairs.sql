-- uses: staged_delivery_person_years, yearly_payers
SELECT year, ins, pers_id, baby_count
FROM staged_delivery_person_years JOIN yearly_payers USING (pers_id, year)
WHERE age > 12 AND year BETWEEN 2019 AND 2024
