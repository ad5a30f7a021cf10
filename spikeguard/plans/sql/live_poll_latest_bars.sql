-- Per (symbol, ts), the newest complete polled version of the bar.
SELECT symbol, ts, open, high, low, close, volume, poll_id, polled_ts FROM intraday_polls
WHERE poll_id IS NOT NULL AND polled_ts IS NOT NULL AND symbol IS NOT NULL AND ts IS NOT NULL
  AND open IS NOT NULL AND NOT isnan(open) AND high IS NOT NULL AND NOT isnan(high)
  AND low IS NOT NULL AND NOT isnan(low) AND close IS NOT NULL AND NOT isnan(close)
  AND volume IS NOT NULL AND dividends IS NOT NULL AND NOT isnan(dividends)
  AND stock_splits IS NOT NULL AND NOT isnan(stock_splits)
QUALIFY row_number() OVER (PARTITION BY symbol, ts ORDER BY polled_ts DESC, poll_id DESC) = 1
