-- Each tick once, as the deduplicating stream appends it.
WITH t AS (
  SELECT * FROM ticks QUALIFY row_number() OVER (PARTITION BY tick_id ORDER BY tick_id) = 1
)
SELECT * FROM t
