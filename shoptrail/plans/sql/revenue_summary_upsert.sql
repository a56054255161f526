SELECT event_time::DATE AS event_day, main_category, count(*) AS sales, sum(price) AS revenue,
       count(*) FILTER (is_new) AS sales_added
FROM (
    SELECT DISTINCT *, false AS is_new FROM warehouse_core WHERE event_time IS NOT NULL
    UNION ALL
    SELECT *, true FROM (FROM live_core EXCEPT FROM warehouse_core)
)
WHERE event_type = 'purchase' AND isfinite(price) AND price >= 0
GROUP BY ALL
