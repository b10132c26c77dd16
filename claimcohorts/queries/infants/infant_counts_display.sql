-- uses: infant_claim_windows
WITH shown AS (
    SELECT *, CAST(round_even(1000 * n_nb_claim / n_enrolled_in_window, 0) AS INTEGER) AS tenths,
           list_position(['Medicaid', 'Commercial', 'Total'], ins) AS place
    FROM infant_claim_windows
    WHERE ins != 'Other'
)
SELECT CAST(row_number() OVER (ORDER BY year, place) AS INTEGER) AS row_no, year, ins,
       format('{:,}', n_enrolled_in_window) AS n_enrolled_in_window, format('{:,}', n_nb_claim) AS n_nb_claim,
       format('{}.{}%', tenths // 10, tenths % 10) AS pct_nb_claim
FROM shown
