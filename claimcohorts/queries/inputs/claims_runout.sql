WITH claims AS (
    SELECT CAST(date_trunc('month', min(dos_from)) AS DATE) AS service_month,
           CAST(date_diff('month', min(dos_from), min(load_dt)) AS INTEGER) AS lag_months
    FROM medical_adj
    WHERE pers_id IS NOT NULL AND clm_id IS NOT NULL AND dos_from IS NOT NULL AND load_dt IS NOT NULL
    GROUP BY pers_id, clm_id
)
SELECT DISTINCT service_month, lag_months,
       count(*) OVER (PARTITION BY service_month, lag_months) AS n_claims,
       cume_dist() OVER (PARTITION BY service_month ORDER BY lag_months) AS cum_pct
FROM claims
