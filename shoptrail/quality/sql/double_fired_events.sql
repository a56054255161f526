SELECT *,
       lag(event_time) OVER (
           PARTITION BY user_id, user_session, product_id, event_type ORDER BY event_time
       ) AS previous_time
FROM (
    SELECT DISTINCT user_id, user_session, product_id, event_type, event_time
    FROM session_events WHERE product_id IS NOT NULL AND event_type IS NOT NULL
)
QUALIFY event_time <= previous_time + INTERVAL 2 SECONDS
