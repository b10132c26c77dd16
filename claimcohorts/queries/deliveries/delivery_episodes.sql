-- uses: delivery_episode_summary, yearly_payers
SELECT e.*, CAST(year(e.delivery_dt) AS INTEGER) AS delivery_year, p.prim_med_plan, ifnull(p.ins, 'Not Enrolled') AS ins
FROM delivery_episode_summary e LEFT JOIN yearly_payers p ON p.pers_id = e.pers_id AND p.year = year(e.delivery_dt)
WHERE year(e.delivery_dt) BETWEEN 2019 AND 2025
