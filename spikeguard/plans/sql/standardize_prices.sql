-- z-scores of the four prices per symbol with the population standard deviation.
WITH clean AS (
  SELECT * FROM daily_bars
  WHERE symbol IS NOT NULL AND ts IS NOT NULL
    AND open IS NOT NULL AND NOT isnan(open) AND high IS NOT NULL AND NOT isnan(high)
    AND low IS NOT NULL AND NOT isnan(low) AND close IS NOT NULL AND NOT isnan(close)
    AND volume IS NOT NULL AND dividends IS NOT NULL AND NOT isnan(dividends)
    AND stock_splits IS NOT NULL AND NOT isnan(stock_splits)
  QUALIFY row_number() OVER (PARTITION BY symbol, ts ORDER BY ts) = 1
),
s AS (
  SELECT symbol, avg(open) AS mo, stddev_pop(open) AS so, avg(high) AS mh, stddev_pop(high) AS sh,
         avg(low) AS ml, stddev_pop(low) AS sl, avg(close) AS mc, stddev_pop(close) AS sc
  FROM clean GROUP BY symbol
)
SELECT c.symbol, c.ts,
       CASE WHEN so > 0 THEN (open - mo) / so ELSE 0.0 END AS z_open,
       CASE WHEN sh > 0 THEN (high - mh) / sh ELSE 0.0 END AS z_high,
       CASE WHEN sl > 0 THEN (low - ml) / sl ELSE 0.0 END AS z_low,
       CASE WHEN sc > 0 THEN (close - mc) / sc ELSE 0.0 END AS z_close
FROM clean c JOIN s USING (symbol)
