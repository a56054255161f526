SELECT event_time, event_type, product_id, category_id, main_category, sub_category,
       subsub_category, brand, price, user_id, user_session
FROM wide_rows WHERE origin = 'history'
