-- Stored daily bars with no null or NaN in any column, repeats kept.
SELECT * FROM daily_bars
WHERE symbol IS NOT NULL AND ts IS NOT NULL
  AND open IS NOT NULL AND NOT isnan(open) AND high IS NOT NULL AND NOT isnan(high)
  AND low IS NOT NULL AND NOT isnan(low) AND close IS NOT NULL AND NOT isnan(close)
  AND volume IS NOT NULL AND dividends IS NOT NULL AND NOT isnan(dividends)
  AND stock_splits IS NOT NULL AND NOT isnan(stock_splits)
