-- Bars with at least one anomaly review and at least one normal review.
WITH fl AS (SELECT flag_id, upper(trim(symbol)) AS symbol, ts, flag, reviewer, flagged_ts FROM analyst_flags)
SELECT symbol, ts, count(*) AS n_reviews, count(*) FILTER (WHERE flag = -1) AS n_anomaly,
       count(*) FILTER (WHERE flag = 1) AS n_normal
FROM fl GROUP BY symbol, ts
HAVING count(*) FILTER (WHERE flag = -1) > 0 AND count(*) FILTER (WHERE flag = 1) > 0
