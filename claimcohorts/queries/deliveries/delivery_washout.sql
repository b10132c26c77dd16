-- uses: delivery_episode_summary
WITH RECURSIVE openings(pers_id, delivery_no, opened) AS (
    SELECT pers_id, CAST(1 AS BIGINT), min(delivery_dt) FROM delivery_episode_summary GROUP BY pers_id
    UNION ALL
    SELECT pers_id, delivery_no + 1, min(delivery_dt)
    FROM openings JOIN delivery_episode_summary USING (pers_id)
    WHERE delivery_dt - opened >= 270
    GROUP BY pers_id, delivery_no
)
SELECT pers_id, delivery_no, opened AS delivery_dt, max(e.delivery_dt) AS last_episode_dt,
       count(*) AS n_episodes, max(baby_count) AS baby_count
FROM openings JOIN delivery_episode_summary e USING (pers_id)
WHERE e.delivery_dt - opened BETWEEN 0 AND 269
GROUP BY pers_id, delivery_no, opened
