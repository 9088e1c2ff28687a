SELECT CAST(row_number() OVER (ORDER BY total_sales DESC NULLS LAST, dept_id) AS INTEGER) AS rank, dept_id, stores, total_sales, sales_rows, mean_sales
FROM (SELECT dept_id, count(DISTINCT store_id) AS stores, count(*) AS sales_rows, CAST(sum(store_weekly_sales) AS DECIMAL(28,2)) AS total_sales, CAST(sum(store_weekly_sales) AS DOUBLE) / count(store_weekly_sales) AS mean_sales FROM enriched GROUP BY dept_id)
QUALIFY rank <= 10
