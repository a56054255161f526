WITH prices AS (
    SELECT product_id, event_time AS valid_from, max(abs(price)) AS price
    FROM (FROM events_history UNION ALL FROM events_live)
    WHERE event_time IS NOT NULL AND product_id IS NOT NULL AND isfinite(price) AND price >= 0
    GROUP BY ALL
),
changes AS (
    SELECT *, lag(price) OVER (PARTITION BY product_id ORDER BY valid_from) AS previous_price
    FROM prices QUALIFY price IS DISTINCT FROM previous_price
)
SELECT *, lead(valid_from) OVER (PARTITION BY product_id ORDER BY valid_from) AS valid_to
FROM changes
