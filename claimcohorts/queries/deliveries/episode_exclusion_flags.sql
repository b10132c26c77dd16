-- uses: delivery_episode_summary, delivery_episode_labels, trimmed_matches
WITH lists AS (
    SELECT pers_id, episode_id, list(DISTINCT tab) AS tabs
    FROM delivery_episode_labels JOIN trimmed_matches USING (pers_id, clm_id)
    GROUP BY ALL
)
SELECT pers_id, episode_id, delivery_dt, baby_count,
       list_contains(tabs, 'delivery_twin_excl') AS is_multiple, list_contains(tabs, 'stillbirth_excl') AS is_stillbirth
FROM delivery_episode_summary JOIN lists USING (pers_id, episode_id)
