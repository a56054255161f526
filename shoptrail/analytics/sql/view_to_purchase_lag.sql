SELECT bought.user_id, bought.product_id, purchased_at, count(event_time) AS view_count,
       min(event_time) AS first_view_at, max(event_time) AS last_view_at,
       (epoch_us(purchased_at) - epoch_us(first_view_at)) // 1000000 AS lag_seconds
FROM (
    SELECT DISTINCT user_id, product_id, event_time AS purchased_at FROM history
    WHERE event_type = 'purchase' AND user_id IS NOT NULL AND product_id IS NOT NULL
) AS bought
LEFT JOIN (FROM history WHERE event_type = 'view') AS viewed
    ON viewed.user_id = bought.user_id AND viewed.product_id = bought.product_id
   AND event_time BETWEEN purchased_at - INTERVAL 7 DAYS AND purchased_at
GROUP BY 1, 2, 3
