WITH deliveries AS (
    SELECT * REPLACE (
        if(regexp_full_match(event_type, ' *'), NULL, event_type) AS event_type,
        if(regexp_full_match(category_code, ' *'), NULL, category_code) AS category_code,
        if(regexp_full_match(brand, ' *'), NULL, brand) AS brand,
        if(regexp_full_match(user_session, ' *'), NULL, user_session) AS user_session,
        if(regexp_full_match(referrer, ' *'), NULL, referrer) AS referrer
    )
    FROM events_feed WHERE event_time IS NOT NULL
)
SELECT DISTINCT * EXCLUDE (origin, happened_at) FROM routed_rows
WHERE origin = 'live' OR origin = 'feed' AND dataset <> 'error_values'
UNION ALL BY NAME
SELECT 'error_values' AS dataset, * FROM deliveries
WHERE isnan(price) OR isnan(discount)
   OR feed_id NOT IN (SELECT feed_id FROM deliveries WHERE COLUMNS(*) IS NOT NULL)
