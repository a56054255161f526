WITH abandoned AS (
    SELECT user_id, user_session, product_id,
           max(event_time) FILTER (event_type = 'cart') AS carted_at,
           last(finite ORDER BY event_time, finite NULLS FIRST)
               FILTER (event_type = 'cart') AS price
    FROM (SELECT *, if(isfinite(price), price, NULL) AS finite FROM session_events)
    WHERE product_id IS NOT NULL
    GROUP BY user_id, user_session, product_id
    HAVING carted_at > coalesce(
        max(event_time) FILTER (event_type IN ('purchase', 'remove_from_cart')), '-infinity'
    )
)
SELECT *, (
    SELECT min(event_time) FROM history
    WHERE event_type = 'purchase' AND user_id = abandoned.user_id
      AND product_id = abandoned.product_id
      AND event_time BETWEEN carted_at AND carted_at + INTERVAL 7 DAYS
) AS recovered_at
FROM abandoned
