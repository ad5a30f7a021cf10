-- Joint binned counts of every ordered pair of distinct price columns per symbol.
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
binned AS (
  SELECT lv.symbol, lv.ts, lv.column_name, CAST(least(floor((lv.value - bw.lo) / bw.w), 19) AS INTEGER) AS bin
  FROM lv JOIN bw USING (symbol, column_name)
)
SELECT a.symbol, a.column_name AS col_a, b.column_name AS col_b, a.bin AS bin_a, b.bin AS bin_b, count(*) AS count
FROM binned a JOIN binned b ON a.symbol = b.symbol AND a.ts = b.ts AND a.column_name <> b.column_name
GROUP BY ALL
