-- Polls, span, largest gap and broken rows per symbol and UTC day of polling.
WITH p AS (SELECT *, to_timestamp(floor(epoch(polled_ts) / 86400) * 86400) AS day FROM intraday_polls),
r AS (
  SELECT symbol, day, count(DISTINCT poll_id) AS n_polls, min(polled_ts) AS first_polled_ts,
         max(polled_ts) AS last_polled_ts, count(*) AS n_rows,
         count(*) FILTER (WHERE poll_id IS NULL OR polled_ts IS NULL OR symbol IS NULL OR ts IS NULL
                          OR open IS NULL OR isnan(open) OR high IS NULL OR isnan(high) OR low IS NULL OR isnan(low)
                          OR close IS NULL OR isnan(close) OR volume IS NULL OR dividends IS NULL OR isnan(dividends)
                          OR stock_splits IS NULL OR isnan(stock_splits)) AS n_broken
  FROM p GROUP BY symbol, day
),
times AS (SELECT DISTINCT symbol, day, epoch_us(polled_ts) AS us FROM p),
g AS (
  SELECT symbol, day, max(gap) AS max_gap_seconds FROM (
    SELECT symbol, day, (us - lag(us) OVER (PARTITION BY symbol, day ORDER BY us)) / 1e6 AS gap FROM times
  ) GROUP BY symbol, day
)
SELECT r.symbol, r.day, n_polls, first_polled_ts, last_polled_ts, max_gap_seconds, n_rows, n_broken
FROM r LEFT JOIN g USING (symbol, day)
