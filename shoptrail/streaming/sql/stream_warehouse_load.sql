SELECT DISTINCT * EXCLUDE (origin, happened_at) FROM routed_rows WHERE origin = 'live'
