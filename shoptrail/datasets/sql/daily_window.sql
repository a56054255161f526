SELECT * FROM events_live WHERE event_time::DATE = DATE '2024-01-15'
