SELECT 'markdown1' AS factor, count(*) AS pairs, avg(x) AS mean_factor,
  CASE WHEN count(*) >= 2 AND var_samp(x) > 0 THEN covar_samp(x, y) / var_samp(x) END AS slope,
  CASE WHEN count(*) >= 2 AND var_samp(x) > 0 AND var_samp(y) > 0 THEN covar_samp(x, y) / sqrt(var_samp(x) * var_samp(y)) END AS correlation
FROM (SELECT CAST(markdown1 AS DOUBLE) AS x, CAST(week_sales AS DOUBLE) AS y FROM store_weeks WHERE markdown1 IS NOT NULL AND week_sales IS NOT NULL)
UNION ALL SELECT 'markdown2' AS factor, count(*) AS pairs, avg(x) AS mean_factor,
  CASE WHEN count(*) >= 2 AND var_samp(x) > 0 THEN covar_samp(x, y) / var_samp(x) END AS slope,
  CASE WHEN count(*) >= 2 AND var_samp(x) > 0 AND var_samp(y) > 0 THEN covar_samp(x, y) / sqrt(var_samp(x) * var_samp(y)) END AS correlation
FROM (SELECT CAST(markdown2 AS DOUBLE) AS x, CAST(week_sales AS DOUBLE) AS y FROM store_weeks WHERE markdown2 IS NOT NULL AND week_sales IS NOT NULL)
UNION ALL SELECT 'markdown3' AS factor, count(*) AS pairs, avg(x) AS mean_factor,
  CASE WHEN count(*) >= 2 AND var_samp(x) > 0 THEN covar_samp(x, y) / var_samp(x) END AS slope,
  CASE WHEN count(*) >= 2 AND var_samp(x) > 0 AND var_samp(y) > 0 THEN covar_samp(x, y) / sqrt(var_samp(x) * var_samp(y)) END AS correlation
FROM (SELECT CAST(markdown3 AS DOUBLE) AS x, CAST(week_sales AS DOUBLE) AS y FROM store_weeks WHERE markdown3 IS NOT NULL AND week_sales IS NOT NULL)
UNION ALL SELECT 'markdown4' AS factor, count(*) AS pairs, avg(x) AS mean_factor,
  CASE WHEN count(*) >= 2 AND var_samp(x) > 0 THEN covar_samp(x, y) / var_samp(x) END AS slope,
  CASE WHEN count(*) >= 2 AND var_samp(x) > 0 AND var_samp(y) > 0 THEN covar_samp(x, y) / sqrt(var_samp(x) * var_samp(y)) END AS correlation
FROM (SELECT CAST(markdown4 AS DOUBLE) AS x, CAST(week_sales AS DOUBLE) AS y FROM store_weeks WHERE markdown4 IS NOT NULL AND week_sales IS NOT NULL)
UNION ALL SELECT 'markdown5' AS factor, count(*) AS pairs, avg(x) AS mean_factor,
  CASE WHEN count(*) >= 2 AND var_samp(x) > 0 THEN covar_samp(x, y) / var_samp(x) END AS slope,
  CASE WHEN count(*) >= 2 AND var_samp(x) > 0 AND var_samp(y) > 0 THEN covar_samp(x, y) / sqrt(var_samp(x) * var_samp(y)) END AS correlation
FROM (SELECT CAST(markdown5 AS DOUBLE) AS x, CAST(week_sales AS DOUBLE) AS y FROM store_weeks WHERE markdown5 IS NOT NULL AND week_sales IS NOT NULL)
