SELECT event_time, event_type, product_id, category_id, category_code, brand, price, user_id,
       user_session, usual_price,
       CASE
           WHEN price < 0 THEN 'negative'
           WHEN price > 10 * usual_price THEN 'high'
           WHEN 10 * price < usual_price THEN 'low'
       END AS reason
FROM history
JOIN (
    SELECT product_id, quantile_disc(price, 0.5) AS usual_price
    FROM history WHERE isfinite(price) AND price > 0 GROUP BY ALL
) USING (product_id)
WHERE isfinite(price) AND price <> 0 AND reason IS NOT NULL
