-- Ticks the validating stream quarantines, one row per tick id.
WITH t AS (
  SELECT * FROM ticks QUALIFY row_number() OVER (PARTITION BY tick_id ORDER BY tick_id) = 1
),
c AS (
  SELECT tick_id, symbol, ts, price, size,
         CASE WHEN price IS NULL THEN 'null_price'
              WHEN isnan(price) OR isinf(price) THEN 'nonfinite_price'
              WHEN price <= 0 THEN 'nonpositive_price'
              WHEN size IS NULL THEN 'null_size'
              WHEN size <= 0 THEN 'nonpositive_size' END AS reason
  FROM t
)
SELECT * FROM c WHERE reason IS NOT NULL
