SELECT DISTINCT * EXCLUDE (origin, received_at)
FROM staged_rows WHERE origin = 'history' AND event_time <= TIMESTAMP '2024-01-15'
