-- uses: headline_comparison
SELECT year, m.vital_n,
       m.n AS n_mothers, m.diff AS diff_mothers, m.pct_diff AS pct_diff_mothers,
       b.n AS n_babies, b.diff AS diff_babies, b.pct_diff AS pct_diff_babies,
       i.n AS n_newborns, i.diff AS diff_newborns, i.pct_diff AS pct_diff_newborns
FROM (FROM headline_comparison WHERE measure = 'mothers' AND ins = 'Total') m
LEFT JOIN (FROM headline_comparison WHERE measure = 'babies') b USING (year, ins)
LEFT JOIN (FROM headline_comparison WHERE measure = 'newborns') i USING (year, ins)
