-- Twenty equal-width bins per symbol and price column, empty bins included.
WITH d AS (
  SELECT * FROM daily_bars QUALIFY row_number() OVER (PARTITION BY symbol, ts ORDER BY ts) = 1
), l AS (
  SELECT symbol, ts, 'open' AS column_name, open AS value FROM d
  UNION ALL SELECT symbol, ts, 'high', high FROM d
  UNION ALL SELECT symbol, ts, 'low', low FROM d
  UNION ALL SELECT symbol, ts, 'close', close FROM d
),
lv AS (SELECT * FROM l WHERE value IS NOT NULL AND NOT isnan(value)), b0 AS (SELECT symbol, column_name, min(value) AS mn, max(value) AS mx FROM lv GROUP BY ALL),
bw AS (
  SELECT symbol, column_name,
         CASE WHEN mn = mx THEN mn - 0.5 ELSE mn END AS lo,
         CASE WHEN mn = mx THEN mx + 0.5 ELSE mx END AS hi,
         (CASE WHEN mn = mx THEN mx + 0.5 ELSE mx END - CASE WHEN mn = mx THEN mn - 0.5 ELSE mn END) / 20.0 AS w
  FROM b0
),
c AS (
  SELECT lv.symbol, lv.column_name, CAST(least(floor((lv.value - bw.lo) / bw.w), 19) AS INTEGER) AS bin, count(*) AS cnt
  FROM lv JOIN bw USING (symbol, column_name) GROUP BY ALL
),
grid AS (SELECT bw.*, CAST(g.bin AS INTEGER) AS bin FROM bw CROSS JOIN range(20) AS g(bin))
SELECT grid.symbol, grid.column_name, grid.bin, grid.lo + grid.bin * grid.w AS bin_lo,
       grid.lo + (grid.bin + 1) * grid.w AS bin_hi, coalesce(c.cnt, 0) AS count
FROM grid LEFT JOIN c USING (symbol, column_name, bin)
