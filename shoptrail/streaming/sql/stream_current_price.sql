SELECT product_id, last(price ORDER BY event_time, price) AS price, max(event_time) AS priced_at,
       min(price) AS lowest_price, max(price) AS highest_price
FROM live WHERE product_id IS NOT NULL AND isfinite(price) AND price >= 0 GROUP BY product_id
