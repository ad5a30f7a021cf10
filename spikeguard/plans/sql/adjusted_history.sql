-- Daily bars with prices times the product of (1 - dividend / base) over the symbol's later dividends.
WITH bars AS (SELECT DISTINCT ON (symbol, ts) * FROM daily_bars),
based AS (
  SELECT b.*, (SELECT arg_max(e.close, e.ts) FROM bars e
               WHERE e.symbol = b.symbol AND e.ts < b.ts AND isfinite(e.close) AND e.close > 0) AS base
  FROM bars b WHERE b.dividends > 0
),
kept AS (SELECT symbol, ts, 1 - dividends / base AS ratio FROM based WHERE dividends < base),
factors AS (
  SELECT b.*, coalesce((SELECT product(k.ratio) FROM kept k WHERE k.symbol = b.symbol AND k.ts > b.ts), 1) AS factor
  FROM bars b
)
SELECT symbol, ts, open * factor AS open, high * factor AS high, low * factor AS low, close * factor AS close,
       volume, dividends, stock_splits, factor
FROM factors
