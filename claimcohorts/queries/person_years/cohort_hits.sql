-- uses: staged_delivery_hits, staged_newborn_hits
SELECT 'Deliveries' AS cohort, * RENAME (age_ok AS qualifies) FROM staged_delivery_hits
UNION ALL BY NAME
SELECT 'Newborns' AS cohort, * RENAME (in_dob_window AS qualifies) FROM staged_newborn_hits
