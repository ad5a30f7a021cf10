-- Valid ticks priced strictly beyond their symbol's 1.5 IQR fences.
WITH v AS (
  SELECT * FROM ticks
  WHERE price IS NOT NULL AND NOT isnan(price) AND price > 0
  QUALIFY row_number() OVER (PARTITION BY tick_id ORDER BY tick_id) = 1
),
q AS (SELECT symbol, quantile_cont(price, 0.25) AS q1, quantile_cont(price, 0.75) AS q3 FROM v GROUP BY symbol),
f AS (SELECT symbol, q1 - 1.5 * (q3 - q1) AS lo_fence, q3 + 1.5 * (q3 - q1) AS hi_fence FROM q)
SELECT v.tick_id, v.symbol, v.ts, v.price, f.lo_fence, f.hi_fence
FROM v JOIN f USING (symbol) WHERE v.price < f.lo_fence OR v.price > f.hi_fence
