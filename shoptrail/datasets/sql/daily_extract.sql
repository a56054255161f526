SELECT DISTINCT * EXCLUDE (origin, received_at), DATE '2024-01-16' AS batch_date
FROM staged_rows WHERE origin = 'live' AND event_time::DATE = DATE '2024-01-15'
