SELECT user_id, user_session, min(event_time) AS started_at, max(event_time) AS ended_at,
       count(*) AS event_count,
       count(*) FILTER (event_type = 'view') AS views,
       count(*) FILTER (event_type = 'cart') AS carts,
       count(*) FILTER (event_type = 'remove_from_cart') AS removals,
       count(*) FILTER (event_type = 'purchase') AS purchases,
       count(DISTINCT product_id) AS product_count,
       first(product_id ORDER BY event_time, product_id)
           FILTER (product_id IS NOT NULL) AS first_product,
       sum(if(event_type = 'purchase' AND isfinite(price) AND price >= 0, price, 0)) AS revenue
FROM session_events GROUP BY ALL
