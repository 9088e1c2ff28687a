-- Staged, grouped, accepted and current rows of the three landed tables (DuckDB).
-- Shared CTEs that every reference query of the warehouse starts from.

staged_stores AS (
  SELECT
    CASE WHEN regexp_full_match(regexp_replace(Store, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(Store, '^\s+|\s+$', '', 'g') AS INTEGER) END AS store_id,
    CASE WHEN NOT (Type IS NULL OR lower(regexp_replace(Type, '^\s+|\s+$', '', 'g')) IN ('', 'na', 'n/a', 'nan', 'null', 'none')) THEN regexp_replace(Type, '^\s+|\s+$', '', 'g') END AS store_type,
    CASE WHEN regexp_full_match(regexp_replace(Size, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(Size, '^\s+|\s+$', '', 'g') AS INTEGER) END AS store_size,
    source_file,
    CAST(landed_at AS TIMESTAMP) AS landed_at,
    CAST((CASE WHEN NOT (Store IS NULL OR lower(regexp_replace(Store, '^\s+|\s+$', '', 'g')) IN ('', 'na', 'n/a', 'nan', 'null', 'none')) AND (CASE WHEN regexp_full_match(regexp_replace(Store, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(Store, '^\s+|\s+$', '', 'g') AS INTEGER) END) IS NULL THEN 1 ELSE 0 END) + (CASE WHEN NOT (Type IS NULL OR lower(regexp_replace(Type, '^\s+|\s+$', '', 'g')) IN ('', 'na', 'n/a', 'nan', 'null', 'none')) AND (CASE WHEN NOT (Type IS NULL OR lower(regexp_replace(Type, '^\s+|\s+$', '', 'g')) IN ('', 'na', 'n/a', 'nan', 'null', 'none')) THEN regexp_replace(Type, '^\s+|\s+$', '', 'g') END) IS NULL THEN 1 ELSE 0 END) + (CASE WHEN NOT (Size IS NULL OR lower(regexp_replace(Size, '^\s+|\s+$', '', 'g')) IN ('', 'na', 'n/a', 'nan', 'null', 'none')) AND (CASE WHEN regexp_full_match(regexp_replace(Size, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(Size, '^\s+|\s+$', '', 'g') AS INTEGER) END) IS NULL THEN 1 ELSE 0 END) AS INTEGER) AS bad_fields
  FROM store_list
),
staged_sales AS (
  SELECT
    CASE WHEN regexp_full_match(regexp_replace(Store, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(Store, '^\s+|\s+$', '', 'g') AS INTEGER) END AS store_id,
    CASE WHEN regexp_full_match(regexp_replace(Dept, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(Dept, '^\s+|\s+$', '', 'g') AS INTEGER) END AS dept_id,
    CASE WHEN regexp_full_match(regexp_replace(Date, '^\s+|\s+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(regexp_replace(Date, '^\s+|\s+$', '', 'g') AS DATE) END AS store_date,
    CASE WHEN regexp_full_match(regexp_replace(Weekly_Sales, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_replace(Weekly_Sales, '^\s+|\s+$', '', 'g') AS DECIMAL(18,2)) END AS store_weekly_sales,
    CASE WHEN lower(regexp_replace(IsHoliday, '^\s+|\s+$', '', 'g')) IN ('true', 't', 'yes', 'y', '1') THEN TRUE WHEN lower(regexp_replace(IsHoliday, '^\s+|\s+$', '', 'g')) IN ('false', 'f', 'no', 'n', '0') THEN FALSE END AS is_holiday,
    source_file,
    CAST(landed_at AS TIMESTAMP) AS landed_at,
    CAST((CASE WHEN NOT (Store IS NULL OR lower(regexp_replace(Store, '^\s+|\s+$', '', 'g')) IN ('', 'na', 'n/a', 'nan', 'null', 'none')) AND (CASE WHEN regexp_full_match(regexp_replace(Store, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(Store, '^\s+|\s+$', '', 'g') AS INTEGER) END) IS NULL THEN 1 ELSE 0 END) + (CASE WHEN NOT (Dept IS NULL OR lower(regexp_replace(Dept, '^\s+|\s+$', '', 'g')) IN ('', 'na', 'n/a', 'nan', 'null', 'none')) AND (CASE WHEN regexp_full_match(regexp_replace(Dept, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(Dept, '^\s+|\s+$', '', 'g') AS INTEGER) END) IS NULL THEN 1 ELSE 0 END) + (CASE WHEN NOT (Date IS NULL OR lower(regexp_replace(Date, '^\s+|\s+$', '', 'g')) IN ('', 'na', 'n/a', 'nan', 'null', 'none')) AND (CASE WHEN regexp_full_match(regexp_replace(Date, '^\s+|\s+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(regexp_replace(Date, '^\s+|\s+$', '', 'g') AS DATE) END) IS NULL THEN 1 ELSE 0 END) + (CASE WHEN NOT (Weekly_Sales IS NULL OR lower(regexp_replace(Weekly_Sales, '^\s+|\s+$', '', 'g')) IN ('', 'na', 'n/a', 'nan', 'null', 'none')) AND (CASE WHEN regexp_full_match(regexp_replace(Weekly_Sales, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_replace(Weekly_Sales, '^\s+|\s+$', '', 'g') AS DECIMAL(18,2)) END) IS NULL THEN 1 ELSE 0 END) + (CASE WHEN NOT (IsHoliday IS NULL OR lower(regexp_replace(IsHoliday, '^\s+|\s+$', '', 'g')) IN ('', 'na', 'n/a', 'nan', 'null', 'none')) AND (CASE WHEN lower(regexp_replace(IsHoliday, '^\s+|\s+$', '', 'g')) IN ('true', 't', 'yes', 'y', '1') THEN TRUE WHEN lower(regexp_replace(IsHoliday, '^\s+|\s+$', '', 'g')) IN ('false', 'f', 'no', 'n', '0') THEN FALSE END) IS NULL THEN 1 ELSE 0 END) AS INTEGER) AS bad_fields
  FROM dept_weekly
),
staged_context AS (
  SELECT
    CASE WHEN regexp_full_match(regexp_replace(Store, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(Store, '^\s+|\s+$', '', 'g') AS INTEGER) END AS store_id,
    CASE WHEN regexp_full_match(regexp_replace(Date, '^\s+|\s+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(regexp_replace(Date, '^\s+|\s+$', '', 'g') AS DATE) END AS store_date,
    CASE WHEN regexp_full_match(regexp_replace(Temperature, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_replace(Temperature, '^\s+|\s+$', '', 'g') AS DECIMAL(6,2)) END AS store_temperature,
    CASE WHEN regexp_full_match(regexp_replace(Fuel_Price, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_replace(Fuel_Price, '^\s+|\s+$', '', 'g') AS DECIMAL(6,3)) END AS fuel_price,
    CASE WHEN regexp_full_match(regexp_replace(MarkDown1, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_replace(MarkDown1, '^\s+|\s+$', '', 'g') AS DECIMAL(18,2)) END AS markdown1,
    CASE WHEN regexp_full_match(regexp_replace(MarkDown2, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_replace(MarkDown2, '^\s+|\s+$', '', 'g') AS DECIMAL(18,2)) END AS markdown2,
    CASE WHEN regexp_full_match(regexp_replace(MarkDown3, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_replace(MarkDown3, '^\s+|\s+$', '', 'g') AS DECIMAL(18,2)) END AS markdown3,
    CASE WHEN regexp_full_match(regexp_replace(MarkDown4, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_replace(MarkDown4, '^\s+|\s+$', '', 'g') AS DECIMAL(18,2)) END AS markdown4,
    CASE WHEN regexp_full_match(regexp_replace(MarkDown5, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_replace(MarkDown5, '^\s+|\s+$', '', 'g') AS DECIMAL(18,2)) END AS markdown5,
    CASE WHEN regexp_full_match(regexp_replace(CPI, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_replace(CPI, '^\s+|\s+$', '', 'g') AS DECIMAL(12,7)) END AS cpi,
    CASE WHEN regexp_full_match(regexp_replace(Unemployment, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_replace(Unemployment, '^\s+|\s+$', '', 'g') AS DECIMAL(6,3)) END AS unemployment,
    CASE WHEN lower(regexp_replace(IsHoliday, '^\s+|\s+$', '', 'g')) IN ('true', 't', 'yes', 'y', '1') THEN TRUE WHEN lower(regexp_replace(IsHoliday, '^\s+|\s+$', '', 'g')) IN ('false', 'f', 'no', 'n', '0') THEN FALSE END AS is_holiday,
    source_file,
    CAST(landed_at AS TIMESTAMP) AS landed_at,
    CAST((CASE WHEN NOT (Store IS NULL OR lower(regexp_replace(Store, '^\s+|\s+$', '', 'g')) IN ('', 'na', 'n/a', 'nan', 'null', 'none')) AND (CASE WHEN regexp_full_match(regexp_replace(Store, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(Store, '^\s+|\s+$', '', 'g') AS INTEGER) END) IS NULL THEN 1 ELSE 0 END) + (CASE WHEN NOT (Date IS NULL OR lower(regexp_replace(Date, '^\s+|\s+$', '', 'g')) IN ('', 'na', 'n/a', 'nan', 'null', 'none')) AND (CASE WHEN regexp_full_match(regexp_replace(Date, '^\s+|\s+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(regexp_replace(Date, '^\s+|\s+$', '', 'g') AS DATE) END) IS NULL THEN 1 ELSE 0 END) + (CASE WHEN NOT (Temperature IS NULL OR lower(regexp_replace(Temperature, '^\s+|\s+$', '', 'g')) IN ('', 'na', 'n/a', 'nan', 'null', 'none')) AND (CASE WHEN regexp_full_match(regexp_replace(Temperature, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_replace(Temperature, '^\s+|\s+$', '', 'g') AS DECIMAL(6,2)) END) IS NULL THEN 1 ELSE 0 END) + (CASE WHEN NOT (Fuel_Price IS NULL OR lower(regexp_replace(Fuel_Price, '^\s+|\s+$', '', 'g')) IN ('', 'na', 'n/a', 'nan', 'null', 'none')) AND (CASE WHEN regexp_full_match(regexp_replace(Fuel_Price, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_replace(Fuel_Price, '^\s+|\s+$', '', 'g') AS DECIMAL(6,3)) END) IS NULL THEN 1 ELSE 0 END) + (CASE WHEN NOT (MarkDown1 IS NULL OR lower(regexp_replace(MarkDown1, '^\s+|\s+$', '', 'g')) IN ('', 'na', 'n/a', 'nan', 'null', 'none')) AND (CASE WHEN regexp_full_match(regexp_replace(MarkDown1, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_replace(MarkDown1, '^\s+|\s+$', '', 'g') AS DECIMAL(18,2)) END) IS NULL THEN 1 ELSE 0 END) + (CASE WHEN NOT (MarkDown2 IS NULL OR lower(regexp_replace(MarkDown2, '^\s+|\s+$', '', 'g')) IN ('', 'na', 'n/a', 'nan', 'null', 'none')) AND (CASE WHEN regexp_full_match(regexp_replace(MarkDown2, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_replace(MarkDown2, '^\s+|\s+$', '', 'g') AS DECIMAL(18,2)) END) IS NULL THEN 1 ELSE 0 END) + (CASE WHEN NOT (MarkDown3 IS NULL OR lower(regexp_replace(MarkDown3, '^\s+|\s+$', '', 'g')) IN ('', 'na', 'n/a', 'nan', 'null', 'none')) AND (CASE WHEN regexp_full_match(regexp_replace(MarkDown3, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_replace(MarkDown3, '^\s+|\s+$', '', 'g') AS DECIMAL(18,2)) END) IS NULL THEN 1 ELSE 0 END) + (CASE WHEN NOT (MarkDown4 IS NULL OR lower(regexp_replace(MarkDown4, '^\s+|\s+$', '', 'g')) IN ('', 'na', 'n/a', 'nan', 'null', 'none')) AND (CASE WHEN regexp_full_match(regexp_replace(MarkDown4, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_replace(MarkDown4, '^\s+|\s+$', '', 'g') AS DECIMAL(18,2)) END) IS NULL THEN 1 ELSE 0 END) + (CASE WHEN NOT (MarkDown5 IS NULL OR lower(regexp_replace(MarkDown5, '^\s+|\s+$', '', 'g')) IN ('', 'na', 'n/a', 'nan', 'null', 'none')) AND (CASE WHEN regexp_full_match(regexp_replace(MarkDown5, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_replace(MarkDown5, '^\s+|\s+$', '', 'g') AS DECIMAL(18,2)) END) IS NULL THEN 1 ELSE 0 END) + (CASE WHEN NOT (CPI IS NULL OR lower(regexp_replace(CPI, '^\s+|\s+$', '', 'g')) IN ('', 'na', 'n/a', 'nan', 'null', 'none')) AND (CASE WHEN regexp_full_match(regexp_replace(CPI, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_replace(CPI, '^\s+|\s+$', '', 'g') AS DECIMAL(12,7)) END) IS NULL THEN 1 ELSE 0 END) + (CASE WHEN NOT (Unemployment IS NULL OR lower(regexp_replace(Unemployment, '^\s+|\s+$', '', 'g')) IN ('', 'na', 'n/a', 'nan', 'null', 'none')) AND (CASE WHEN regexp_full_match(regexp_replace(Unemployment, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_replace(Unemployment, '^\s+|\s+$', '', 'g') AS DECIMAL(6,3)) END) IS NULL THEN 1 ELSE 0 END) + (CASE WHEN NOT (IsHoliday IS NULL OR lower(regexp_replace(IsHoliday, '^\s+|\s+$', '', 'g')) IN ('', 'na', 'n/a', 'nan', 'null', 'none')) AND (CASE WHEN lower(regexp_replace(IsHoliday, '^\s+|\s+$', '', 'g')) IN ('true', 't', 'yes', 'y', '1') THEN TRUE WHEN lower(regexp_replace(IsHoliday, '^\s+|\s+$', '', 'g')) IN ('false', 'f', 'no', 'n', '0') THEN FALSE END) IS NULL THEN 1 ELSE 0 END) AS INTEGER) AS bad_fields
  FROM store_context
),
groups_stores AS (
  SELECT store_id, source_file, landed_at, count(*) AS n,
         count(DISTINCT {'t': store_type, 's': store_size}) AS variants,
         any_value(store_type) AS store_type, any_value(store_size) AS store_size,
         CASE WHEN store_id IS NULL THEN 'missing_key'
              WHEN count(DISTINCT {'t': store_type, 's': store_size}) > 1 THEN 'conflict' END AS reason
  FROM staged_stores GROUP BY store_id, source_file, landed_at
),
groups_sales AS (
  SELECT store_id, dept_id, store_date, source_file, landed_at, count(*) AS n,
         any_value(store_weekly_sales) AS store_weekly_sales, any_value(is_holiday) AS is_holiday,
         CASE WHEN store_id IS NULL OR dept_id IS NULL OR store_date IS NULL THEN 'missing_key'
              WHEN count(DISTINCT {'v': store_weekly_sales, 'h': is_holiday}) > 1 THEN 'conflict' END AS reason
  FROM staged_sales GROUP BY store_id, dept_id, store_date, source_file, landed_at
),
groups_context AS (
  SELECT store_id, store_date, source_file, landed_at, count(*) AS n,
         any_value(store_temperature) AS store_temperature, any_value(fuel_price) AS fuel_price,
         any_value(markdown1) AS markdown1, any_value(markdown2) AS markdown2, any_value(markdown3) AS markdown3,
         any_value(markdown4) AS markdown4, any_value(markdown5) AS markdown5,
         any_value(cpi) AS cpi, any_value(unemployment) AS unemployment, any_value(is_holiday) AS is_holiday,
         CASE WHEN store_id IS NULL OR store_date IS NULL THEN 'missing_key'
              WHEN count(DISTINCT {'a': store_temperature, 'b': fuel_price, 'c': markdown1, 'd': markdown2,
                                   'e': markdown3, 'f': markdown4, 'g': markdown5, 'h': cpi, 'i': unemployment,
                                   'j': is_holiday}) > 1 THEN 'conflict' END AS reason
  FROM staged_context GROUP BY store_id, store_date, source_file, landed_at
),
accepted_stores AS (SELECT * EXCLUDE (n, variants, reason) FROM groups_stores WHERE reason IS NULL),
accepted_sales AS (SELECT * EXCLUDE (n, reason) FROM groups_sales WHERE reason IS NULL),
accepted_context AS (SELECT * EXCLUDE (n, reason) FROM groups_context WHERE reason IS NULL),
current_stores AS (
  SELECT * FROM accepted_stores
  QUALIFY row_number() OVER (PARTITION BY store_id ORDER BY landed_at DESC, source_file DESC) = 1
),
current_sales AS (
  SELECT *, min(landed_at) OVER (PARTITION BY store_id, dept_id, store_date) AS first_landed_at FROM accepted_sales
  QUALIFY row_number() OVER (PARTITION BY store_id, dept_id, store_date ORDER BY landed_at DESC, source_file DESC) = 1
),
current_context AS (
  SELECT * FROM accepted_context
  QUALIFY row_number() OVER (PARTITION BY store_id, store_date ORDER BY landed_at DESC, source_file DESC) = 1
),
date_flags AS (
  SELECT store_date, bool_or(is_holiday) AS is_holiday FROM current_sales GROUP BY store_date
),
enriched AS (
  SELECT s.store_id, s.dept_id, s.store_date,
         CAST(year(s.store_date) * 10000 + month(s.store_date) * 100 + day(s.store_date) AS INTEGER) AS date_id,
         s.store_weekly_sales, st.store_size, c.store_temperature, c.fuel_price,
         c.markdown1, c.markdown2, c.markdown3, c.markdown4, c.markdown5, c.cpi, c.unemployment,
         st.store_type, d.is_holiday, s.is_holiday AS sales_is_holiday, c.is_holiday AS context_is_holiday,
         c.store_id IS NOT NULL AS has_context, st.store_id IS NOT NULL AS has_store
  FROM current_sales s
  LEFT JOIN current_context c ON c.store_id = s.store_id AND c.store_date = s.store_date
  LEFT JOIN current_stores st ON st.store_id = s.store_id
  LEFT JOIN date_flags d ON d.store_date = s.store_date
),
store_weeks AS (
  SELECT store_id, store_date, count(*) AS departments, sum(store_weekly_sales) AS week_sales,
         any_value(store_type) AS store_type, any_value(store_size) AS store_size, any_value(is_holiday) AS is_holiday,
         any_value(store_temperature) AS store_temperature, any_value(fuel_price) AS fuel_price,
         any_value(markdown1) AS markdown1, any_value(markdown2) AS markdown2, any_value(markdown3) AS markdown3,
         any_value(markdown4) AS markdown4, any_value(markdown5) AS markdown5,
         any_value(cpi) AS cpi, any_value(unemployment) AS unemployment
  FROM enriched GROUP BY store_id, store_date
)
