-- uses: followed_infants
WITH entered AS (
    FROM followed_infants WHERE entry <= exit
), days AS (
    SELECT ins, t, count(*) FILTER (exit = t AND had_claim) AS n_event,
           count(*) FILTER (t BETWEEN entry AND exit) AS n_at_risk
    FROM (SELECT DISTINCT ins, exit AS t FROM entered WHERE had_claim) JOIN entered USING (ins)
    GROUP BY ALL
)
SELECT *, product(1 - n_event / n_at_risk) OVER so_far AS surv,
       nullif(surv, 0) * sqrt(sum(n_event / nullif(n_at_risk * (n_at_risk - n_event), 0)) OVER so_far) AS std_err
FROM days
WINDOW so_far AS (PARTITION BY ins ORDER BY t)
