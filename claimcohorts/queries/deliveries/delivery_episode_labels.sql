-- uses: episode_labels_by_gap
SELECT * EXCLUDE (gap_days) FROM episode_labels_by_gap WHERE gap_days = 1
