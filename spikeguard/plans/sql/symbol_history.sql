-- Distinct stored daily bars of the symbol with the longest history.
WITH top AS (
  SELECT symbol FROM daily_bars GROUP BY symbol ORDER BY count(*) DESC, symbol ASC LIMIT 1
), d AS (
  SELECT * FROM daily_bars QUALIFY row_number() OVER (PARTITION BY symbol, ts ORDER BY ts) = 1
)
SELECT d.* FROM d JOIN top USING (symbol)
