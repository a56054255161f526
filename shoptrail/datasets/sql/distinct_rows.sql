SELECT DISTINCT * FROM events_history
