-- One row per tick id, all columns as stored.
WITH t AS (
  SELECT * FROM ticks QUALIFY row_number() OVER (PARTITION BY tick_id ORDER BY tick_id) = 1
)
SELECT * FROM t
