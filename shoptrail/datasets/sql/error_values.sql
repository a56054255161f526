SELECT * EXCLUDE (origin, received_at)
FROM staged_rows
WHERE origin = 'history'
  AND (event_time IS NULL OR event_type IS NULL OR product_id IS NULL OR category_id IS NULL
       OR category_code IS NULL OR brand IS NULL OR price IS NULL OR isnan(price)
       OR user_id IS NULL OR user_session IS NULL)
