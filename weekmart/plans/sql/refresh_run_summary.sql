, starts AS (
  SELECT vrsn_start_date AS run_at,
         count(*) FILTER (WHERE rn = 1) AS new_keys, count(*) FILTER (WHERE rn > 1) AS changed_keys
  FROM (SELECT *, row_number() OVER (PARTITION BY store_id, dept_id, date_id ORDER BY vrsn_start_date) AS rn FROM fact)
  GROUP BY 1
)
SELECT r.t AS run_at, sum(coalesce(s.new_keys, 0)) OVER (ORDER BY r.t) AS snapshot_keys, coalesce(s.new_keys, 0) AS new_keys,
       coalesce(s.changed_keys, 0) AS changed_keys,
       sum(coalesce(s.new_keys, 0)) OVER (ORDER BY r.t) - coalesce(s.new_keys, 0) - coalesce(s.changed_keys, 0) AS unchanged_keys,
       coalesce(s.new_keys, 0) + coalesce(s.changed_keys, 0) AS opened_versions, coalesce(s.changed_keys, 0) AS closed_versions,
       sum(coalesce(s.new_keys, 0)) OVER (ORDER BY r.t) AS open_after
FROM runs r LEFT JOIN starts s ON s.run_at = r.t
