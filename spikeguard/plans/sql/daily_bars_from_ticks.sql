-- Daily bars per symbol and UTC date of valid ticks.
WITH v AS (
  SELECT * FROM ticks
  WHERE price IS NOT NULL AND NOT isnan(price) AND price > 0
  QUALIFY row_number() OVER (PARTITION BY tick_id ORDER BY tick_id) = 1
)
SELECT symbol, to_timestamp(floor(epoch(ts) / 86400) * 86400) AS ts,
       first(price ORDER BY ts, tick_id) AS open, max(price) AS high, min(price) AS low,
       first(price ORDER BY ts DESC, tick_id DESC) AS close, sum(coalesce(size, 0)) AS volume, count(*) AS n_ticks
FROM v GROUP BY symbol, to_timestamp(floor(epoch(ts) / 86400) * 86400)
