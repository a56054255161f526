WITH audiences AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS size
    FROM (
        SELECT DISTINCT user_id, user_session, product_id FROM session_events
        WHERE event_type = 'view' AND product_id IS NOT NULL
    )
    QUALIFY size >= 5
)
SELECT a.product_id AS product_a, b.product_id AS product_b,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM audiences AS a JOIN audiences AS b USING (user_id, user_session)
WHERE a.product_id < b.product_id
GROUP BY a.product_id, a.size, b.product_id, b.size HAVING similarity >= 0.5
