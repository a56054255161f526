WITH RECURSIVE baskets AS (
    SELECT DISTINCT user_id, user_session, product_id FROM session_events
    WHERE event_type = 'purchase' AND product_id IS NOT NULL
),
held AS (
    SELECT user_id, user_session, [product_id] AS items, 0::BIGINT AS basket_count FROM baskets
    UNION ALL
    SELECT user_id, user_session, list_append(items, product_id),
           count(*) OVER (PARTITION BY items, product_id) AS holders
    FROM held JOIN baskets USING (user_id, user_session)
    WHERE product_id > items[-1]
    QUALIFY holders >= 3
)
SELECT DISTINCT array_to_string(items, ',') AS product_ids, len(items)::INTEGER AS set_size,
       basket_count
FROM held
WHERE set_size >= 2
  AND basket_count * 100000 >= (SELECT count(DISTINCT (user_id, user_session)) FROM baskets)
