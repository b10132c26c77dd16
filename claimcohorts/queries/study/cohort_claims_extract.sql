-- uses: delivery_episodes, infant_spine
WITH members AS (
    SELECT DISTINCT 'delivery' AS cohort, pers_id, episode_id, delivery_dt AS index_dt, 270 AS days_before
    FROM delivery_episodes
    UNION ALL
    SELECT 'infant', pers_id, 0, dob, 0 FROM infant_spine
), billed AS (
    SELECT row_number() OVER () AS row_id, *
    FROM (SELECT pers_id, clm_id, dos_from AS dos, true AS is_line FROM medical_adj
          UNION ALL
          SELECT pers_id, clm_id, dos, false FROM med_dx)
), chosen AS (
    SELECT cohort, pers_id, episode_id, clm_id, is_line, CAST(dos - index_dt AS INTEGER) AS day
    FROM billed JOIN members USING (pers_id)
    WHERE dos - index_dt BETWEEN -days_before AND 400
    QUALIFY row_number() OVER (PARTITION BY cohort, row_id ORDER BY abs(dos - index_dt), episode_id) = 1
)
SELECT cohort, pers_id, episode_id, index_dt,
       count(*) FILTER (is_line) AS n_lines, count(*) FILTER (NOT is_line) AS n_dx, count(DISTINCT clm_id) AS n_claims,
       min(day) AS first_day, max(day) AS last_day
FROM members LEFT JOIN chosen USING (cohort, pers_id, episode_id)
GROUP BY ALL
