SELECT period, total_sales, lag(period) OVER (ORDER BY period) AS previous_period,
  lag(total_sales) OVER (ORDER BY period) AS previous_total,
  CAST(total_sales - lag(total_sales) OVER (ORDER BY period) AS DECIMAL(29,2)) AS change,
  CASE WHEN lag(total_sales) OVER (ORDER BY period) <> 0 THEN
    CAST(total_sales - lag(total_sales) OVER (ORDER BY period) AS DOUBLE) * 100.0 / CAST(lag(total_sales) OVER (ORDER BY period) AS DOUBLE) END AS change_percent
FROM (SELECT CAST(year(store_date) * 100 + month(store_date) AS INTEGER) AS period, CAST(sum(store_weekly_sales) AS DECIMAL(28,2)) AS total_sales FROM enriched GROUP BY 1)
