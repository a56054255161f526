WITH sold AS (
    SELECT event_day, event_time, product_id, main_category, sub_category, brand, price
    FROM live WHERE event_type = 'purchase' AND isfinite(price) AND price >= 0
)
SELECT *, sales - merged_sales AS lost_sales
FROM (SELECT event_day, count(*) AS sales, sum(price) AS revenue FROM sold GROUP BY ALL)
JOIN (
    SELECT event_day, count(*) AS merged_sales, sum(price) AS merged_revenue
    FROM (SELECT DISTINCT * FROM sold) GROUP BY ALL
) USING (event_day)
