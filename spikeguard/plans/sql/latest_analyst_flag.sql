-- The latest review per normalised symbol and date, with the review count.
WITH fl AS (SELECT flag_id, upper(trim(symbol)) AS symbol, ts, flag, reviewer, flagged_ts FROM analyst_flags)
SELECT symbol, ts, flag, flag_id, reviewer, flagged_ts, count(*) OVER (PARTITION BY symbol, ts) AS n_reviews
FROM fl QUALIFY row_number() OVER (PARTITION BY symbol, ts ORDER BY flagged_ts DESC, flag_id DESC) = 1
