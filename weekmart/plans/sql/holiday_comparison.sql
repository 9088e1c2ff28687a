SELECT *, CASE WHEN ordinary_mean <> 0 THEN holiday_mean / ordinary_mean END AS ratio
FROM (SELECT count(*) FILTER (WHERE is_holiday) AS holiday_weeks, avg(CAST(week_sales AS DOUBLE)) FILTER (WHERE is_holiday) AS holiday_mean,
  count(*) FILTER (WHERE NOT is_holiday) AS ordinary_weeks, avg(CAST(week_sales AS DOUBLE)) FILTER (WHERE NOT is_holiday) AS ordinary_mean FROM store_weeks WHERE is_holiday IS NOT NULL AND week_sales IS NOT NULL)
