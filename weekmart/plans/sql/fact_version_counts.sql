SELECT CAST(versions AS INTEGER) AS versions, count(*) AS keys, count(*) * (versions - 1) AS closed_versions FROM (SELECT count(*) AS versions FROM fact GROUP BY store_id, dept_id, date_id) GROUP BY versions
