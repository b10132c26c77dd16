-- uses: simple_delivery_pairs, staged_delivery_person_years, delivery_episodes
WITH found(method, pers_id, year) AS (
              SELECT 'simple', pers_id, year FROM simple_delivery_pairs
    UNION ALL SELECT 'staged', pers_id, year
              FROM staged_delivery_person_years WHERE any_claim_age_ok AND NOT has_mult_dob
    UNION ALL SELECT 'episodes', pers_id, delivery_year FROM delivery_episodes
), persons AS (
    SELECT year, 'simple' IN list(method) AS in_simple, 'staged' IN list(method) AS in_staged,
           'episodes' IN list(method) AS in_episodes
    FROM found
    WHERE year BETWEEN 2019 AND 2024
    GROUP BY year, pers_id
), counts AS (
    SELECT *, count(*) AS n_persons FROM persons GROUP BY ALL
)
SELECT *, n_persons / sum(n_persons) OVER (PARTITION BY year) AS pct_of_year FROM counts
