SELECT date_trunc('hour', event_time) AS hour_start, main_category, count(*) AS event_count,
       count(paid) AS sales, coalesce(sum(paid), 0) AS revenue
FROM (
    SELECT *, if(event_type = 'purchase' AND isfinite(price) AND price >= 0, price, NULL) AS paid
    FROM live
)
GROUP BY ALL
