-- Summary statistics per symbol and numeric column of the distinct stored bars.
WITH d AS (
  SELECT * FROM daily_bars QUALIFY row_number() OVER (PARTITION BY symbol, ts ORDER BY ts) = 1
),
l AS (
  SELECT symbol, 'open' AS column_name, open AS x FROM d
  UNION ALL SELECT symbol, 'high', high FROM d
  UNION ALL SELECT symbol, 'low', low FROM d
  UNION ALL SELECT symbol, 'close', close FROM d
  UNION ALL SELECT symbol, 'volume', CAST(volume AS DOUBLE) FROM d
  UNION ALL SELECT symbol, 'dividends', dividends FROM d
  UNION ALL SELECT symbol, 'stock_splits', stock_splits FROM d
),
lv AS (SELECT symbol, column_name, CASE WHEN isnan(x) THEN NULL ELSE x END AS v FROM l)
SELECT symbol, column_name, count(v) AS n, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75, max(v) AS max
FROM lv GROUP BY symbol, column_name
