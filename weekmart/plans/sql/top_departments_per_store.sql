SELECT store_id, CAST(row_number() OVER (PARTITION BY store_id ORDER BY total_sales DESC NULLS LAST, dept_id) AS INTEGER) AS rank, dept_id, total_sales, sales_rows
FROM (SELECT store_id, dept_id, CAST(sum(store_weekly_sales) AS DECIMAL(28,2)) AS total_sales, count(*) AS sales_rows FROM enriched GROUP BY ALL)
QUALIFY rank <= 10
