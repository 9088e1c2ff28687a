, totals AS (SELECT store_id, store_date, sum(store_weekly_sales) AS sales FROM current_sales GROUP BY ALL HAVING count(store_weekly_sales) > 0),
dates AS (SELECT DISTINCT a.store_date FROM totals a WHERE EXISTS (SELECT 1 FROM totals b WHERE b.store_date = a.store_date - 364)),
stores AS (SELECT DISTINCT store_id FROM totals)
SELECT d.store_date,
       CAST(coalesce(sum(a.sales), 0) AS DECIMAL(28,2)) AS total_sales,
       CAST(coalesce(sum(b.sales), 0) AS DECIMAL(28,2)) AS earlier_total,
       count(a.sales + b.sales) AS comparable_stores,
       CAST(coalesce(sum(a.sales) FILTER (b.sales IS NOT NULL), 0) AS DECIMAL(28,2)) AS comparable_sales,
       CAST(coalesce(sum(b.sales) FILTER (a.sales IS NOT NULL), 0) AS DECIMAL(28,2)) AS comparable_earlier,
       CAST(coalesce(sum(a.sales) FILTER (b.sales IS NULL), 0) AS DECIMAL(28,2)) AS gained_sales,
       CAST(coalesce(sum(b.sales) FILTER (a.sales IS NULL), 0) AS DECIMAL(28,2)) AS lost_sales,
       100 * CAST(comparable_sales - comparable_earlier AS DOUBLE) / nullif(CAST(comparable_earlier AS DOUBLE), 0) AS comparable_percent
FROM dates d CROSS JOIN stores s
LEFT JOIN totals a ON a.store_id = s.store_id AND a.store_date = d.store_date
LEFT JOIN totals b ON b.store_id = s.store_id AND b.store_date = d.store_date - 364
GROUP BY d.store_date
