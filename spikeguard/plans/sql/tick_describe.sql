-- Exact statistics of tick price and size per symbol, one row per tick id.
WITH t AS (
  SELECT * FROM ticks QUALIFY row_number() OVER (PARTITION BY tick_id ORDER BY tick_id) = 1
),
l AS (
  SELECT symbol, 'price' AS column_name, price AS x FROM t
  UNION ALL SELECT symbol, 'size', CAST(size AS DOUBLE) FROM t
),
lv AS (SELECT symbol, column_name, CASE WHEN isnan(x) THEN NULL ELSE x END AS v FROM l)
SELECT symbol, column_name, count(v) AS n, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75, max(v) AS max
FROM lv GROUP BY symbol, column_name HAVING count(v) > 0
