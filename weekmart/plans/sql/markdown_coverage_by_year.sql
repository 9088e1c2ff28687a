SELECT CAST(year(store_date) AS INTEGER) AS year, count(*) AS store_weeks,
  count(markdown1) AS markdown1_weeks, count(markdown2) AS markdown2_weeks, count(markdown3) AS markdown3_weeks,
  count(markdown4) AS markdown4_weeks, count(markdown5) AS markdown5_weeks,
  count(*) FILTER (WHERE markdown1 IS NOT NULL OR markdown2 IS NOT NULL OR markdown3 IS NOT NULL
                   OR markdown4 IS NOT NULL OR markdown5 IS NOT NULL) AS any_markdown_weeks,
  CAST(count(markdown1) AS DOUBLE) / count(*) AS markdown1_share, CAST(count(markdown2) AS DOUBLE) / count(*) AS markdown2_share,
  CAST(count(markdown3) AS DOUBLE) / count(*) AS markdown3_share, CAST(count(markdown4) AS DOUBLE) / count(*) AS markdown4_share,
  CAST(count(markdown5) AS DOUBLE) / count(*) AS markdown5_share,
  CAST(count(*) FILTER (WHERE markdown1 IS NOT NULL OR markdown2 IS NOT NULL OR markdown3 IS NOT NULL
                        OR markdown4 IS NOT NULL OR markdown5 IS NOT NULL) AS DOUBLE) / count(*) AS any_markdown_share
FROM store_weeks GROUP BY 1
