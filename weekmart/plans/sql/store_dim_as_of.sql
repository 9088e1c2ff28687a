, moment AS (SELECT min(CAST(landed_at AS TIMESTAMP)) AS ts FROM store_list WHERE source_file = 'landing/stores/stores_20200702.csv')
SELECT p.store_id, p.dept_id, st.store_type, st.store_size, p.insert_date,
       (SELECT max(t) FROM (SELECT CAST(landed_at AS TIMESTAMP) AS t FROM store_list UNION ALL SELECT CAST(landed_at AS TIMESTAMP) FROM dept_weekly UNION ALL SELECT CAST(landed_at AS TIMESTAMP) FROM store_context), moment WHERE t <= ts) AS update_date
FROM (SELECT store_id, dept_id, min(landed_at) AS insert_date FROM accepted_sales, moment WHERE landed_at <= ts GROUP BY ALL) p
LEFT JOIN (
  SELECT store_id, store_type, store_size FROM accepted_stores, moment WHERE landed_at <= ts
  QUALIFY row_number() OVER (PARTITION BY store_id ORDER BY landed_at DESC, source_file DESC) = 1
) st ON st.store_id = p.store_id
