SELECT user_id, max(in_span) AS peak_count, count(*) AS event_count,
       count(DISTINCT product_id) AS product_count,
       count(*) FILTER (event_type = 'purchase') AS purchase_count
FROM (
    SELECT *, count(*) OVER (
        PARTITION BY user_id ORDER BY epoch_us(event_time)
        RANGE BETWEEN CURRENT ROW AND 59999999 FOLLOWING
    ) AS in_span
    FROM history WHERE user_id IS NOT NULL
)
GROUP BY ALL HAVING peak_count >= 20
