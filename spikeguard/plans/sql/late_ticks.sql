-- Ticks whose ts is behind the greatest ts received strictly earlier, minus one hour.
WITH t AS (
  SELECT * FROM ticks QUALIFY row_number() OVER (PARTITION BY tick_id ORDER BY tick_id) = 1
),
w AS (
  SELECT *, max(ts) OVER (ORDER BY epoch_us(received_ts) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 1 HOUR AS watermark_ts
  FROM t
)
SELECT tick_id, symbol, ts, received_ts, watermark_ts FROM w WHERE ts < watermark_ts
