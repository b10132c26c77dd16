-- uses: delivery_code_hits
SELECT pers_id, clm_id,
       min(dos_from) AS dos_from, max(dos_thru) AS dos_thru,
       min(admit_dt) AS admit_dt, max(discharge_dt) AS discharge_dt,
       max(trim(claim_type, ' ')) AS claim_type, count(*) AS n_lines
FROM medical_adj SEMI JOIN delivery_code_hits USING (pers_id, clm_id)
GROUP BY ALL
