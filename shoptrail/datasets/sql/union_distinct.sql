SELECT * FROM events_history
UNION BY NAME SELECT * FROM events_live
UNION BY NAME SELECT * EXCLUDE (feed_id, received_at, discount, referrer) FROM events_feed
