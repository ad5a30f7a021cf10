-- Twenty equal-width bins of valid tick prices per symbol, empty bins included.
WITH v AS (
  SELECT * FROM ticks
  WHERE price IS NOT NULL AND NOT isnan(price) AND price > 0
  QUALIFY row_number() OVER (PARTITION BY tick_id ORDER BY tick_id) = 1
), b0 AS (SELECT symbol, min(price) AS mn, max(price) AS mx FROM v GROUP BY symbol),
bw AS (
  SELECT symbol,
         CASE WHEN mn = mx THEN mn - 0.5 ELSE mn END AS lo,
         (CASE WHEN mn = mx THEN mx + 0.5 ELSE mx END - CASE WHEN mn = mx THEN mn - 0.5 ELSE mn END) / 20.0 AS w
  FROM b0
),
c AS (
  SELECT v.symbol, CAST(least(floor((v.price - bw.lo) / bw.w), 19) AS INTEGER) AS bin, count(*) AS cnt
  FROM v JOIN bw USING (symbol) GROUP BY ALL
),
grid AS (SELECT bw.*, CAST(g.bin AS INTEGER) AS bin FROM bw CROSS JOIN range(20) AS g(bin))
SELECT grid.symbol, grid.bin, grid.lo + grid.bin * grid.w AS bin_lo, grid.lo + (grid.bin + 1) * grid.w AS bin_hi,
       coalesce(c.cnt, 0) AS count
FROM grid LEFT JOIN c USING (symbol, bin)
