-- Each live bar with the last complete daily bar of an earlier UTC date.
WITH clean AS (
    SELECT DISTINCT symbol, ts, close FROM daily_bars
    WHERE open IS NOT NULL AND NOT isnan(open) AND high IS NOT NULL AND NOT isnan(high)
      AND low IS NOT NULL AND NOT isnan(low) AND close IS NOT NULL AND NOT isnan(close)
      AND volume IS NOT NULL AND dividends IS NOT NULL AND NOT isnan(dividends)
      AND stock_splits IS NOT NULL AND NOT isnan(stock_splits)
),
matched AS (
    SELECT p.*, (SELECT max(c.ts) FROM clean c
                 WHERE c.symbol = p.symbol AND CAST(c.ts AS DATE) < CAST(p.ts AS DATE)) AS prev_ts
    FROM intraday_polls p
)
SELECT m.poll_id, m.polled_ts, m.symbol, m.ts, m.close, m.prev_ts, c.close AS prev_close,
       CASE WHEN c.close <> 0 AND isfinite(c.close) AND isfinite(m.close)
            THEN 100 * (m.close / c.close - 1) END AS change_pct
FROM matched m LEFT JOIN clean c ON c.symbol = m.symbol AND c.ts = m.prev_ts
