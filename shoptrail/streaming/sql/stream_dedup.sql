SELECT DISTINCT * EXCLUDE (origin, received_at)
FROM staged_rows WHERE origin = 'feed' AND event_time IS NOT NULL
