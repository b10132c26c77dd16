-- uses: simple_newborn_pairs
SELECT year, if(medicaid_plan = 'MD', 'Medicaid', if(commercial_plan = 'C', 'Commercial', 'Other')) AS ins,
       count(DISTINCT pers_id) AS n_newborns
FROM simple_newborn_pairs JOIN submitter_info USING (payor_code)
GROUP BY ALL
