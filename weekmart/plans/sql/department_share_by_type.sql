SELECT store_type, dept_id, stores, sales_rows, total_sales, type_total_sales,
       CASE WHEN type_total_sales <> 0 THEN CAST(total_sales AS DOUBLE) / CAST(type_total_sales AS DOUBLE) END AS share
FROM (SELECT *, CAST(sum(total_sales) OVER (PARTITION BY store_type) AS DECIMAL(28,2)) AS type_total_sales
      FROM (SELECT store_type, dept_id, count(DISTINCT store_id) AS stores, count(*) AS sales_rows,
                   CAST(sum(store_weekly_sales) AS DECIMAL(28,2)) AS total_sales
            FROM enriched GROUP BY store_type, dept_id))
