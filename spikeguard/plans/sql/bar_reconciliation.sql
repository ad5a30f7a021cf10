-- Provider bars and trade bars of the days with trades, matched on symbol and day.
WITH valid AS (
  SELECT DISTINCT ON (tick_id) symbol, ts, tick_id, price FROM ticks
  WHERE price IS NOT NULL AND NOT isnan(price) AND price > 0
),
t AS (
  SELECT symbol, time_bucket(INTERVAL 1 DAY, ts) AS ts, arg_min(price, (ts, tick_id)) AS open, max(price) AS high,
         min(price) AS low, arg_max(price, (ts, tick_id)) AS close, count(*) AS n_ticks
  FROM valid GROUP BY ALL
),
p AS (
  SELECT DISTINCT ON (symbol, ts) * FROM daily_bars
  WHERE ts BETWEEN (SELECT min(ts) FROM t) AND (SELECT max(ts) FROM t)
)
SELECT symbol, ts,
       CASE WHEN t.n_ticks IS NULL THEN 'provider_only' WHEN p.dividends IS NULL THEN 'trades_only' ELSE 'both' END AS status,
       p.open AS provider_open, t.open AS trade_open,
       CASE WHEN isfinite(p.open) AND isfinite(t.open) THEN 100 * (p.open / t.open - 1) END AS open_diff_pct,
       CASE WHEN isfinite(p.high) AND isfinite(t.high) THEN 100 * (p.high / t.high - 1) END AS high_diff_pct,
       CASE WHEN isfinite(p.low) AND isfinite(t.low) THEN 100 * (p.low / t.low - 1) END AS low_diff_pct,
       CASE WHEN isfinite(p.close) AND isfinite(t.close) THEN 100 * (p.close / t.close - 1) END AS close_diff_pct,
       coalesce(t.n_ticks, 0) AS n_ticks
FROM p FULL JOIN t USING (symbol, ts)
