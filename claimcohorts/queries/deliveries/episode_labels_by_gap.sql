-- uses: delivery_qualified_hits
-- A hit opens an episode unless some earlier hit of the person ends late enough to reach it.
WITH hits AS (
    SELECT *, row_number() OVER (ORDER BY dos_from, dos_thru, clm_id, code, code_type, baby_count,
                                          line_dos_from, line_dos_thru) AS place
    FROM delivery_qualified_hits, unnest([0, 1, 3, 7, 14, 30]) AS gaps(gap_days)
), openings AS (
    SELECT *, NOT EXISTS (
        SELECT 1 FROM hits earlier
        WHERE earlier.pers_id = hit.pers_id AND earlier.gap_days = hit.gap_days AND earlier.place < hit.place
          AND earlier.dos_thru + earlier.gap_days >= ifnull(hit.dos_from, DATE '-infinity')
    ) AS opens
    FROM hits hit
)
SELECT * EXCLUDE (place, opens),
       count(*) FILTER (opens) OVER (PARTITION BY gap_days, pers_id ORDER BY place) AS episode_id
FROM openings
