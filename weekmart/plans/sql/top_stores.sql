SELECT CAST(row_number() OVER (ORDER BY total_sales DESC NULLS LAST, store_id) AS INTEGER) AS rank, store_id, store_type, total_sales, sales_rows, mean_sales
FROM (SELECT store_id, max(store_type) AS store_type, count(*) AS sales_rows, CAST(sum(store_weekly_sales) AS DECIMAL(28,2)) AS total_sales, CAST(sum(store_weekly_sales) AS DOUBLE) / count(store_weekly_sales) AS mean_sales FROM enriched GROUP BY store_id)
QUALIFY rank <= 10
