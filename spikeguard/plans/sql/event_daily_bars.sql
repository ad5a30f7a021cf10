-- Daily bars of event values per event type on calendar days of the stored time.
SELECT event_type, date_trunc('day', ts) AS window_start,
       first(value ORDER BY ts, event_id, value) AS open, max(value) AS high, min(value) AS low,
       first(value ORDER BY ts DESC, event_id DESC, value DESC) AS close, count(*) AS volume
FROM events WHERE ts IS NOT NULL AND value IS NOT NULL AND NOT isnan(value)
GROUP BY event_type, date_trunc('day', ts)
