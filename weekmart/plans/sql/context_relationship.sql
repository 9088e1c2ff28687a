SELECT 'store_temperature' AS factor, count(*) AS pairs, avg(x) AS mean_factor,
  CASE WHEN count(*) >= 2 AND var_samp(x) > 0 THEN covar_samp(x, y) / var_samp(x) END AS slope,
  CASE WHEN count(*) >= 2 AND var_samp(x) > 0 AND var_samp(y) > 0 THEN covar_samp(x, y) / sqrt(var_samp(x) * var_samp(y)) END AS correlation
FROM (SELECT CAST(store_temperature AS DOUBLE) AS x, CAST(week_sales AS DOUBLE) AS y FROM store_weeks WHERE store_temperature IS NOT NULL AND week_sales IS NOT NULL)
UNION ALL SELECT 'fuel_price' AS factor, count(*) AS pairs, avg(x) AS mean_factor,
  CASE WHEN count(*) >= 2 AND var_samp(x) > 0 THEN covar_samp(x, y) / var_samp(x) END AS slope,
  CASE WHEN count(*) >= 2 AND var_samp(x) > 0 AND var_samp(y) > 0 THEN covar_samp(x, y) / sqrt(var_samp(x) * var_samp(y)) END AS correlation
FROM (SELECT CAST(fuel_price AS DOUBLE) AS x, CAST(week_sales AS DOUBLE) AS y FROM store_weeks WHERE fuel_price IS NOT NULL AND week_sales IS NOT NULL)
UNION ALL SELECT 'cpi' AS factor, count(*) AS pairs, avg(x) AS mean_factor,
  CASE WHEN count(*) >= 2 AND var_samp(x) > 0 THEN covar_samp(x, y) / var_samp(x) END AS slope,
  CASE WHEN count(*) >= 2 AND var_samp(x) > 0 AND var_samp(y) > 0 THEN covar_samp(x, y) / sqrt(var_samp(x) * var_samp(y)) END AS correlation
FROM (SELECT CAST(cpi AS DOUBLE) AS x, CAST(week_sales AS DOUBLE) AS y FROM store_weeks WHERE cpi IS NOT NULL AND week_sales IS NOT NULL)
UNION ALL SELECT 'unemployment' AS factor, count(*) AS pairs, avg(x) AS mean_factor,
  CASE WHEN count(*) >= 2 AND var_samp(x) > 0 THEN covar_samp(x, y) / var_samp(x) END AS slope,
  CASE WHEN count(*) >= 2 AND var_samp(x) > 0 AND var_samp(y) > 0 THEN covar_samp(x, y) / sqrt(var_samp(x) * var_samp(y)) END AS correlation
FROM (SELECT CAST(unemployment AS DOUBLE) AS x, CAST(week_sales AS DOUBLE) AS y FROM store_weeks WHERE unemployment IS NOT NULL AND week_sales IS NOT NULL)
