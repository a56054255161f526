WITH baskets AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS support,
           count(DISTINCT (user_id, user_session)) OVER () AS total
    FROM (
        SELECT DISTINCT user_id, user_session, product_id FROM session_events
        WHERE event_type = 'purchase' AND product_id IS NOT NULL
    )
)
SELECT a.product_id,
       row_number() OVER (
           PARTITION BY a.product_id ORDER BY count(*) DESC, b.product_id
       )::INTEGER AS position,
       b.product_id AS other_product_id, count(*) AS basket_count,
       basket_count / a.support AS confidence, confidence / (b.support / b.total) AS lift
FROM baskets AS a JOIN baskets AS b USING (user_id, user_session)
WHERE a.product_id <> b.product_id
GROUP BY a.product_id, a.support, b.product_id, b.support, b.total
HAVING basket_count >= 2 QUALIFY position <= 5
