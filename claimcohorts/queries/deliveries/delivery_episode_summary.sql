-- uses: episodes_by_gap
SELECT * EXCLUDE (gap_days) FROM episodes_by_gap WHERE gap_days = 1
