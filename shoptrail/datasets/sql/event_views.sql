-- Source rows with blank strings as null, the distinct events among them, and their core rows.
staged_rows AS NOT MATERIALIZED (
    SELECT * REPLACE (
        if(regexp_full_match(event_type, ' *'), NULL, event_type) AS event_type,
        if(regexp_full_match(category_code, ' *'), NULL, category_code) AS category_code,
        if(regexp_full_match(brand, ' *'), NULL, brand) AS brand,
        if(regexp_full_match(user_session, ' *'), NULL, user_session) AS user_session
    )
    FROM (
        SELECT 'history' AS origin, * FROM events_history
        UNION ALL BY NAME SELECT 'live' AS origin, * FROM events_live
        UNION ALL BY NAME
        SELECT 'feed' AS origin, * EXCLUDE (feed_id, discount, referrer) FROM events_feed
    )
),
wide_rows AS NOT MATERIALIZED (
    SELECT * EXCLUDE (levels),
           levels[1] AS main_category, levels[2] AS sub_category, levels[3] AS subsub_category,
           event_time::DATE AS event_day
    FROM (
        SELECT *, string_split(coalesce(category_code, 'unknown.unknown.unknown'), '.') AS levels
        FROM staged_rows
    )
),
all_events AS NOT MATERIALIZED (
    SELECT DISTINCT * EXCLUDE (received_at) FROM wide_rows WHERE event_time IS NOT NULL
),
history AS (SELECT * FROM all_events WHERE origin = 'history'),
live AS (SELECT * FROM all_events WHERE origin = 'live'),
history_sales AS (
    SELECT *, round(price * 100)::BIGINT AS cents
    FROM history
    WHERE event_type = 'purchase' AND isfinite(price) AND price >= 0
),
session_events AS (SELECT * FROM history WHERE user_id IS NOT NULL AND user_session IS NOT NULL),
core_rows AS NOT MATERIALIZED (
    SELECT origin, event_time, event_type, product_id, category_id, main_category, sub_category,
           subsub_category, brand, price, user_id, user_session
    FROM all_events
),
live_core AS (SELECT DISTINCT * EXCLUDE (origin) FROM core_rows WHERE origin = 'live'),
-- One row per event and table that takes it; happened_at is there even where event_time is not.
routed_rows AS NOT MATERIALIZED (
    SELECT 'core_data' AS dataset, event_time AS happened_at, * EXCLUDE (event_day, category_code)
    FROM all_events
    UNION ALL BY NAME
    SELECT 'revenue_data' AS dataset, event_time AS happened_at, origin, event_time, product_id,
           main_category, sub_category, brand, price
    FROM all_events
    UNION ALL BY NAME
    SELECT 'free_product_data' AS dataset, event_time AS happened_at, origin, product_id, brand,
           price
    FROM all_events WHERE price = 0
    UNION ALL BY NAME
    SELECT 'error_values' AS dataset, event_time AS happened_at,
           * EXCLUDE (event_day, main_category, sub_category, subsub_category)
    FROM all_events
    WHERE event_type IS NULL OR product_id IS NULL OR category_id IS NULL OR category_code IS NULL
       OR brand IS NULL OR price IS NULL OR isnan(price) OR user_id IS NULL OR user_session IS NULL
)
