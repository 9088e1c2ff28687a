SELECT store_id, dept_id, store_date, date_id, store_weekly_sales, store_type, store_size, is_holiday, store_temperature, fuel_price, markdown1, markdown2, markdown3, markdown4, markdown5, cpi, unemployment FROM enriched
