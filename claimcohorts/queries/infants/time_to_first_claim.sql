-- uses: followed_infants
WITH days AS (
    SELECT ins, t, count(*) FILTER (exit = t AND had_claim) AS n_event,
           count(*) FILTER (exit = t AND NOT had_claim) AS n_censor,
           count(*) FILTER (exit = t) AS n_left, count(*) FILTER (exit >= t) AS n_at_risk
    FROM (SELECT DISTINCT ins, exit AS t FROM followed_infants) JOIN followed_infants USING (ins)
    GROUP BY ALL
)
SELECT *, product(1 - n_event / n_at_risk) OVER (PARTITION BY ins ORDER BY t) AS surv, 1 - surv AS cuminc FROM days
