, store_dates AS (SELECT DISTINCT store_id, store_date FROM current_sales),
spans AS (SELECT store_id, dept_id, min(store_date) AS first_date, max(store_date) AS last_date FROM current_sales GROUP BY ALL),
expected AS (
  SELECT p.store_id, p.dept_id, w.store_date, s.store_id IS NULL AS missing,
         count(s.store_id) OVER (PARTITION BY p.store_id, p.dept_id ORDER BY w.store_date) AS seen
  FROM spans p
  JOIN store_dates w ON w.store_id = p.store_id AND w.store_date BETWEEN p.first_date AND p.last_date
  LEFT JOIN current_sales s ON s.store_id = p.store_id AND s.dept_id = p.dept_id AND s.store_date = w.store_date
)
SELECT store_id, dept_id, min(store_date) AS first_missing, max(store_date) AS last_missing, count(*) AS missing_weeks
FROM expected WHERE missing GROUP BY store_id, dept_id, seen
