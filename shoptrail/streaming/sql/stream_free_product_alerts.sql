SELECT product_id, event_day, list_price, min(event_time) AS first_free, count(*) AS free_events,
       count(*) FILTER (event_type = 'purchase') AS free_purchases
FROM live
JOIN (
    SELECT product_id, last(price ORDER BY event_time, price) AS list_price
    FROM history WHERE isfinite(price) AND price > 0 GROUP BY ALL
) USING (product_id)
WHERE price = 0 GROUP BY ALL
