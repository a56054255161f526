SELECT * FROM events_history WHERE event_time <= TIMESTAMP '2024-01-15'
