-- uses: episodes_by_gap
WITH kept AS (
    SELECT *, lag(delivery_dt) OVER (PARTITION BY gap_days, pers_id ORDER BY delivery_dt) AS previous_dt
    FROM episodes_by_gap
    WHERE year(delivery_dt) BETWEEN 2019 AND 2025
)
SELECT gap_days, CAST(year(delivery_dt) AS INTEGER) AS year,
       count(*) AS n_episodes, count(DISTINCT pers_id) AS n_mothers, CAST(sum(baby_count) AS BIGINT) AS n_babies,
       count(*) FILTER (delivery_dt - previous_dt < 270) AS n_too_close
FROM kept
GROUP BY ALL
