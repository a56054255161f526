WITH journeys AS (
    SELECT first(main_category ORDER BY event_time, main_category)
               FILTER (event_type = 'view') AS main_category,
           min(event_time) FILTER (event_type = 'view') AS viewed_at,
           list(event_time) FILTER (event_type = 'cart') AS cart_times,
           max(event_time) FILTER (event_type = 'purchase') AS bought_at
    FROM session_events WHERE product_id IS NOT NULL
    GROUP BY user_id, user_session, product_id HAVING viewed_at IS NOT NULL
)
SELECT main_category, count(*) AS viewed, count(carted_at) AS carted,
       count(*) FILTER (bought_at >= carted_at) AS purchased, purchased / viewed AS conversion
FROM (SELECT *, list_min([t FOR t IN cart_times IF t >= viewed_at]) AS carted_at FROM journeys)
GROUP BY main_category
