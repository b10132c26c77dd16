-- The plans that are not counted under Other.
SELECT *
FROM (VALUES ('Medicaid', 'Medicaid'),
             ('Commercial', 'Commercial'),
             ('Com-Ers', 'Commercial'),
             ('Com-ErsTrs', 'Commercial'),
             ('Com-Trs', 'Commercial')) AS plans(prim_med_plan, payer)
