-- Bars priced strictly beyond the box-plot fences of their symbol and column.
WITH d AS (
  SELECT * FROM daily_bars QUALIFY row_number() OVER (PARTITION BY symbol, ts ORDER BY ts) = 1
), l AS (
  SELECT symbol, ts, 'open' AS column_name, open AS value FROM d
  UNION ALL SELECT symbol, ts, 'high', high FROM d
  UNION ALL SELECT symbol, ts, 'low', low FROM d
  UNION ALL SELECT symbol, ts, 'close', close FROM d
),
lv AS (SELECT * FROM l WHERE value IS NOT NULL AND NOT isnan(value)), f AS (
  SELECT symbol, column_name, count(*) AS n,
         quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3
  FROM lv GROUP BY ALL
),
ff AS (SELECT *, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lo_fence, q3 + 1.5 * (q3 - q1) AS hi_fence FROM f)
SELECT lv.symbol, lv.ts, lv.column_name, lv.value, ff.lo_fence, ff.hi_fence
FROM lv JOIN ff USING (symbol, column_name)
WHERE lv.value < ff.lo_fence OR lv.value > ff.hi_fence
