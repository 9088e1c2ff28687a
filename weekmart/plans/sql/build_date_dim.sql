SELECT CAST(year(store_date) * 10000 + month(store_date) * 100 + day(store_date) AS INTEGER) AS date_id,
  store_date, bool_or(is_holiday) AS is_holiday, min(first_landed_at) AS insert_date, (SELECT max(landed_at) FROM (SELECT landed_at FROM staged_stores UNION ALL SELECT landed_at FROM staged_sales UNION ALL SELECT landed_at FROM staged_context)) AS update_date
FROM current_sales GROUP BY store_date
