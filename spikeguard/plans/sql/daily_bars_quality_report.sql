-- Stored rows, distinct bars, repeats, incomplete bars and date range per symbol.
WITH d AS (
  SELECT * FROM daily_bars QUALIFY row_number() OVER (PARTITION BY symbol, ts ORDER BY ts) = 1
),
r AS (SELECT symbol, count(*) AS n_rows, min(ts) AS first_ts, max(ts) AS last_ts FROM daily_bars GROUP BY symbol),
b AS (
  SELECT symbol, count(*) AS n_bars,
         count(*) FILTER (WHERE open IS NULL OR isnan(open) OR high IS NULL OR isnan(high)
                          OR low IS NULL OR isnan(low) OR close IS NULL OR isnan(close) OR volume IS NULL
                          OR dividends IS NULL OR isnan(dividends) OR stock_splits IS NULL OR isnan(stock_splits)
                          OR ts IS NULL) AS n_incomplete
  FROM d GROUP BY symbol
)
SELECT r.symbol, r.n_rows, b.n_bars, r.n_rows - b.n_bars AS n_repeated, b.n_incomplete, r.first_ts, r.last_ts
FROM r JOIN b USING (symbol)
