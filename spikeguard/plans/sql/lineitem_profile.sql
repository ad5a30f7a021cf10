-- Summary statistics of the four numeric order-line columns.
WITH l AS (
  SELECT 'l_quantity' AS column_name, CAST(l_quantity AS DOUBLE) AS x FROM lineitem
  UNION ALL SELECT 'l_extendedprice', CAST(l_extendedprice AS DOUBLE) FROM lineitem
  UNION ALL SELECT 'l_discount', CAST(l_discount AS DOUBLE) FROM lineitem
  UNION ALL SELECT 'l_tax', CAST(l_tax AS DOUBLE) FROM lineitem
),
lv AS (SELECT column_name, CASE WHEN isnan(x) THEN NULL ELSE x END AS v FROM l)
SELECT  column_name, count(v) AS n, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75, max(v) AS max
FROM lv GROUP BY column_name
