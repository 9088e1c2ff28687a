SELECT 0 AS grouping, store_type, CAST(floor(store_size / 50000) * 50000 AS INTEGER) AS size_band, count(*) AS sales_rows, CAST(sum(store_weekly_sales) AS DECIMAL(28,2)) AS total_sales, CAST(sum(store_weekly_sales) AS DOUBLE) / count(store_weekly_sales) AS mean_sales FROM enriched GROUP BY 1, 2, 3
UNION ALL SELECT 1, store_type, NULL, count(*) AS sales_rows, CAST(sum(store_weekly_sales) AS DECIMAL(28,2)) AS total_sales, CAST(sum(store_weekly_sales) AS DOUBLE) / count(store_weekly_sales) AS mean_sales FROM enriched GROUP BY 1, 2, 3
UNION ALL SELECT 2, NULL, CAST(floor(store_size / 50000) * 50000 AS INTEGER), count(*) AS sales_rows, CAST(sum(store_weekly_sales) AS DECIMAL(28,2)) AS total_sales, CAST(sum(store_weekly_sales) AS DOUBLE) / count(store_weekly_sales) AS mean_sales FROM enriched GROUP BY 1, 2, 3
UNION ALL SELECT 3, NULL, NULL, count(*) AS sales_rows, CAST(sum(store_weekly_sales) AS DECIMAL(28,2)) AS total_sales, CAST(sum(store_weekly_sales) AS DOUBLE) / count(store_weekly_sales) AS mean_sales FROM enriched
