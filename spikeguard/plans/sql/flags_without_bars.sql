-- Reviews whose normalised symbol and date match no stored daily bar.
SELECT a.flag_id, a.symbol, a.ts FROM analyst_flags a
WHERE NOT EXISTS (SELECT 1 FROM daily_bars d WHERE d.symbol = upper(trim(a.symbol)) AND d.ts = a.ts)
