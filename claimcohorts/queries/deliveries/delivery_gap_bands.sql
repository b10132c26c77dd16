-- uses: delivery_gaps
SELECT band_no, band, CAST(sum(n) AS BIGINT) AS n_intervals, sum(n) / (SELECT sum(n) FROM delivery_gaps) AS pct
FROM delivery_gaps
JOIN (VALUES (1, 'Under 30 days', 0, 29),
             (2, '30-89 days', 30, 89),
             (3, '90-179 days', 90, 179),
             (4, '180-269 days', 180, 269),
             (5, '270+ days', 270, 1825)) AS bands(band_no, band, low, high) ON gap_days BETWEEN low AND high
GROUP BY band_no, band
