SELECT store_id, dept_id, date_id, store_size, store_weekly_sales, fuel_price, store_temperature, unemployment, cpi, markdown1, markdown2, markdown3, markdown4, markdown5, vrsn_start_date, vrsn_end_date, insert_date, update_date FROM fact WHERE vrsn_end_date IS NULL
