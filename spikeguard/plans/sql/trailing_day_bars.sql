-- Hourly bars over the day before each symbol's latest valid tick.
WITH v AS (
  SELECT * FROM ticks
  WHERE price IS NOT NULL AND NOT isnan(price) AND price > 0
  QUALIFY row_number() OVER (PARTITION BY tick_id ORDER BY tick_id) = 1
),
lastv AS (SELECT symbol, max(ts) AS last_ts FROM v GROUP BY symbol),
r AS (SELECT v.* FROM v JOIN lastv USING (symbol) WHERE v.ts > lastv.last_ts - INTERVAL 1 DAY AND v.ts <= lastv.last_ts)
SELECT symbol, to_timestamp(floor((epoch(ts) - 1800) / 3600) * 3600 + 1800) AS window_start,
       first(price ORDER BY ts, tick_id) AS open, max(price) AS high, min(price) AS low,
       first(price ORDER BY ts DESC, tick_id DESC) AS close, sum(coalesce(size, 0)) AS volume, count(*) AS n_ticks
FROM r GROUP BY symbol, window_start
