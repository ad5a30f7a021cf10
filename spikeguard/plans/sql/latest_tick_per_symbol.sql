-- The valid tick with the greatest ts per symbol, ties to the largest tick id.
WITH v AS (
  SELECT * FROM ticks
  WHERE price IS NOT NULL AND NOT isnan(price) AND price > 0
  QUALIFY row_number() OVER (PARTITION BY tick_id ORDER BY tick_id) = 1
)
SELECT symbol, tick_id, ts, price, size FROM v
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY ts DESC, tick_id DESC) = 1
