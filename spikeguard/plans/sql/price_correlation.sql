-- Pearson correlation of every ordered pair of numeric columns per symbol, over clean bars.
WITH clean AS (
  SELECT * FROM daily_bars
  WHERE symbol IS NOT NULL AND ts IS NOT NULL
    AND open IS NOT NULL AND NOT isnan(open) AND high IS NOT NULL AND NOT isnan(high)
    AND low IS NOT NULL AND NOT isnan(low) AND close IS NOT NULL AND NOT isnan(close)
    AND volume IS NOT NULL AND dividends IS NOT NULL AND NOT isnan(dividends)
    AND stock_splits IS NOT NULL AND NOT isnan(stock_splits)
  QUALIFY row_number() OVER (PARTITION BY symbol, ts ORDER BY ts) = 1
),
l AS (
  SELECT symbol, ts, 'open' AS col, open AS v FROM clean
  UNION ALL SELECT symbol, ts, 'high', high FROM clean
  UNION ALL SELECT symbol, ts, 'low', low FROM clean
  UNION ALL SELECT symbol, ts, 'close', close FROM clean
  UNION ALL SELECT symbol, ts, 'volume', CAST(volume AS DOUBLE) FROM clean
  UNION ALL SELECT symbol, ts, 'dividends', dividends FROM clean
  UNION ALL SELECT symbol, ts, 'stock_splits', stock_splits FROM clean
),
s AS (
  SELECT a.symbol, a.col AS col_a, b.col AS col_b, covar_pop(a.v, b.v) AS cov,
         stddev_pop(a.v) AS sa, stddev_pop(b.v) AS sb, count(*) AS n
  FROM l a JOIN l b ON a.symbol = b.symbol AND a.ts = b.ts GROUP BY ALL
)
SELECT symbol, col_a, col_b,
       CASE WHEN n >= 2 AND sa > 0 AND sb > 0 THEN CASE WHEN col_a = col_b THEN 1.0 ELSE cov / (sa * sb) END END AS corr
FROM s
