SELECT *,
       concat_ws(',',
           if(feed_id IS NULL, 'feed_id', NULL),
           if(received_at IS NULL, 'received_at', NULL),
           if(user_id IS NULL, 'user_id', NULL),
           if(user_session IS NULL, 'user_session', NULL),
           if(event_time IS NULL, 'event_time', NULL),
           if(event_type IS NULL, 'event_type', NULL),
           if(product_id IS NULL, 'product_id', NULL),
           if(category_id IS NULL, 'category_id', NULL),
           if(category_code IS NULL, 'category_code', NULL),
           if(brand IS NULL, 'brand', NULL),
           if(price IS NULL OR isnan(price), 'price', NULL),
           if(discount IS NULL OR isnan(discount), 'discount', NULL),
           if(referrer IS NULL, 'referrer', NULL)
       ) AS bad_columns
FROM events_feed WHERE bad_columns <> ''
