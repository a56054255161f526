SELECT *, (
    SELECT min(event_time) FROM live
    WHERE event_type = 'purchase' AND user_id = carts.user_id AND product_id = carts.product_id
      AND event_time BETWEEN carted_at AND carted_at + INTERVAL 1 HOUR
) AS purchased_at
FROM (
    SELECT DISTINCT user_id, product_id, event_time AS carted_at FROM live
    WHERE event_type = 'cart' AND user_id IS NOT NULL AND product_id IS NOT NULL
) AS carts
