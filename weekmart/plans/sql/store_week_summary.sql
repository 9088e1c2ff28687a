SELECT store_id, store_date, departments, CAST(week_sales AS DECIMAL(28,2)) AS week_sales, store_type, store_size, is_holiday, store_temperature, fuel_price, markdown1, markdown2, markdown3, markdown4, markdown5, cpi, unemployment FROM store_weeks
