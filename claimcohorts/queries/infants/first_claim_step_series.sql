-- uses: time_to_first_claim
SELECT ins, t, surv, cuminc, cuminc AS y FROM time_to_first_claim WHERE ins != 'Other' AND t <= 365
UNION
SELECT ins, -1, 1, 0, 0 FROM time_to_first_claim WHERE ins != 'Other'
