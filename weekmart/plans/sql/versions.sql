-- Every version of every sales record, rebuilt from one snapshot per run (DuckDB).
-- Shared CTEs that follow those of staged.sql.

all_landings AS (
  SELECT landed_at FROM staged_stores UNION ALL SELECT landed_at FROM staged_sales
  UNION ALL SELECT landed_at FROM staged_context
),
runs AS (SELECT DISTINCT landed_at AS t FROM all_landings),
last_run AS (SELECT max(t) AS last_run FROM runs),
snap_sales AS (
  SELECT r.t, a.* FROM runs r JOIN accepted_sales a ON a.landed_at <= r.t
  QUALIFY row_number() OVER (PARTITION BY r.t, a.store_id, a.dept_id, a.store_date
                             ORDER BY a.landed_at DESC, a.source_file DESC) = 1
),
snap_context AS (
  SELECT r.t, a.* FROM runs r JOIN accepted_context a ON a.landed_at <= r.t
  QUALIFY row_number() OVER (PARTITION BY r.t, a.store_id, a.store_date ORDER BY a.landed_at DESC, a.source_file DESC) = 1
),
snap_stores AS (
  SELECT r.t, a.* FROM runs r JOIN accepted_stores a ON a.landed_at <= r.t
  QUALIFY row_number() OVER (PARTITION BY r.t, a.store_id ORDER BY a.landed_at DESC, a.source_file DESC) = 1
),
snapshots AS (
  SELECT s.t, s.store_id, s.dept_id,
         CAST(year(s.store_date) * 10000 + month(s.store_date) * 100 + day(s.store_date) AS INTEGER) AS date_id,
         st.store_size, s.store_weekly_sales, c.fuel_price, c.store_temperature, c.unemployment, c.cpi,
         c.markdown1, c.markdown2, c.markdown3, c.markdown4, c.markdown5
  FROM snap_sales s
  LEFT JOIN snap_context c ON c.t = s.t AND c.store_id = s.store_id AND c.store_date = s.store_date
  LEFT JOIN snap_stores st ON st.t = s.t AND st.store_id = s.store_id
),
with_prev AS (
  SELECT *, {'v': [store_size, store_weekly_sales, fuel_price, store_temperature, unemployment, cpi, markdown1, markdown2, markdown3, markdown4, markdown5]} AS state,
         lag({'v': [store_size, store_weekly_sales, fuel_price, store_temperature, unemployment, cpi, markdown1, markdown2, markdown3, markdown4, markdown5]}) OVER (PARTITION BY store_id, dept_id, date_id ORDER BY t) AS prev_state
  FROM (SELECT t, store_id, dept_id, date_id, CAST(store_size AS DECIMAL(28,7)) AS store_size,
               CAST(store_weekly_sales AS DECIMAL(28,7)) AS store_weekly_sales,
               CAST(fuel_price AS DECIMAL(28,7)) AS fuel_price, CAST(store_temperature AS DECIMAL(28,7)) AS store_temperature,
               CAST(unemployment AS DECIMAL(28,7)) AS unemployment, CAST(cpi AS DECIMAL(28,7)) AS cpi,
               CAST(markdown1 AS DECIMAL(28,7)) AS markdown1, CAST(markdown2 AS DECIMAL(28,7)) AS markdown2,
               CAST(markdown3 AS DECIMAL(28,7)) AS markdown3, CAST(markdown4 AS DECIMAL(28,7)) AS markdown4,
               CAST(markdown5 AS DECIMAL(28,7)) AS markdown5 FROM snapshots)
),
opened AS (
  SELECT s.*, w.t AS vrsn_start_date
  FROM with_prev w JOIN snapshots s USING (t, store_id, dept_id, date_id)
  WHERE w.prev_state IS NULL OR w.prev_state IS DISTINCT FROM w.state
),
fact AS (
  SELECT store_id, dept_id, date_id, store_size, store_weekly_sales, fuel_price, store_temperature, unemployment, cpi,
         markdown1, markdown2, markdown3, markdown4, markdown5, vrsn_start_date,
         lead(vrsn_start_date) OVER (PARTITION BY store_id, dept_id, date_id ORDER BY vrsn_start_date) AS vrsn_end_date,
         vrsn_start_date AS insert_date,
         coalesce(lead(vrsn_start_date) OVER (PARTITION BY store_id, dept_id, date_id ORDER BY vrsn_start_date),
                  (SELECT last_run FROM last_run)) AS update_date
  FROM opened
)
