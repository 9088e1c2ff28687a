, cents AS (SELECT store_id, dept_id, store_date, store_weekly_sales, landed_at, CAST(store_weekly_sales * 100 AS DOUBLE) AS cents FROM current_sales WHERE store_weekly_sales IS NOT NULL),
usual AS (SELECT store_id, dept_id, median(cents) AS typical FROM cents GROUP BY ALL),
spreads AS (SELECT c.store_id, c.dept_id, median(abs(cents - typical)) AS spread FROM cents c JOIN usual USING (store_id, dept_id) GROUP BY ALL)
SELECT store_id, dept_id, store_date, store_weekly_sales, typical / 100 AS typical_sales, spread / 100 AS spread, landed_at
FROM cents JOIN usual USING (store_id, dept_id) JOIN spreads USING (store_id, dept_id)
WHERE abs(cents - typical) > 8 * spreads.spread
