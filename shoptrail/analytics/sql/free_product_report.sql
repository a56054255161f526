SELECT product_id,
       count(*) FILTER (price = 0) AS free_events,
       count(*) FILTER (price = 0 AND event_type = 'purchase') AS free_purchases,
       min(event_time) FILTER (price = 0) AS first_free,
       max(event_time) FILTER (price = 0) AS last_free,
       quantile_disc(price, 0.5) FILTER (isfinite(price) AND price > 0) AS usual_price,
       free_purchases * usual_price AS value_given
FROM history WHERE product_id IS NOT NULL
GROUP BY product_id HAVING free_events > 0
