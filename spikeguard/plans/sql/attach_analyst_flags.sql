-- Every clean bar with its latest analyst review, null when unreviewed.
WITH clean AS (
  SELECT * FROM daily_bars
  WHERE symbol IS NOT NULL AND ts IS NOT NULL
    AND open IS NOT NULL AND NOT isnan(open) AND high IS NOT NULL AND NOT isnan(high)
    AND low IS NOT NULL AND NOT isnan(low) AND close IS NOT NULL AND NOT isnan(close)
    AND volume IS NOT NULL AND dividends IS NOT NULL AND NOT isnan(dividends)
    AND stock_splits IS NOT NULL AND NOT isnan(stock_splits)
  QUALIFY row_number() OVER (PARTITION BY symbol, ts ORDER BY ts) = 1
), fl AS (SELECT flag_id, upper(trim(symbol)) AS symbol, ts, flag, reviewer, flagged_ts FROM analyst_flags),
latest AS (
  SELECT symbol, ts, flag AS analyst_flag, flag_id FROM fl
  QUALIFY row_number() OVER (PARTITION BY symbol, ts ORDER BY flagged_ts DESC, flag_id DESC) = 1
)
SELECT c.symbol, c.ts, c.open, latest.analyst_flag, latest.flag_id
FROM clean c LEFT JOIN latest USING (symbol, ts)
