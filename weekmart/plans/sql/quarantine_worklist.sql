, aside AS (
  SELECT 'store_list' AS table_name, source_file, store_id, NULL::INTEGER AS dept_id, NULL::DATE AS store_date, reason, landed_at, n FROM groups_stores WHERE reason IS NOT NULL
  UNION ALL SELECT 'dept_weekly', source_file, store_id, dept_id, store_date, reason, landed_at, n FROM groups_sales WHERE reason IS NOT NULL
  UNION ALL SELECT 'store_context', source_file, store_id, NULL, store_date, reason, landed_at, n FROM groups_context WHERE reason IS NOT NULL
),
standing AS (
  SELECT 'store_list' AS table_name, store_id, NULL::INTEGER AS dept_id, NULL::DATE AS store_date, landed_at AS stood_at FROM accepted_stores
  UNION ALL SELECT 'dept_weekly', store_id, dept_id, store_date, landed_at FROM accepted_sales
  UNION ALL SELECT 'store_context', store_id, NULL, store_date, landed_at FROM accepted_context
)
SELECT table_name, source_file, a.store_id, a.dept_id, a.store_date, reason, landed_at, n AS rows,
       CASE WHEN reason = 'missing_key' THEN 'unkeyed' WHEN last_at >= landed_at THEN 'replaced' WHEN last_at IS NOT NULL THEN 'stale' ELSE 'absent' END AS state
FROM aside a LEFT JOIN (SELECT table_name AS t, store_id AS s, dept_id AS d, store_date AS w, max(stood_at) AS last_at FROM standing GROUP BY ALL) k
  ON k.t = a.table_name AND k.s IS NOT DISTINCT FROM a.store_id AND k.d IS NOT DISTINCT FROM a.dept_id AND k.w IS NOT DISTINCT FROM a.store_date
