WITH observations AS (
    SELECT main_category, product_id, ln(price) AS x,
           count(*) FILTER (event_type = 'view') AS views,
           ln((count(*) FILTER (event_type = 'cart') + 1) / (views + 1)) AS y
    FROM history WHERE product_id IS NOT NULL AND isfinite(price) AND price > 0
    GROUP BY main_category, product_id, price HAVING views >= 5
),
centred AS (
    SELECT main_category, product_id, x - avg(x) OVER product AS x, y - avg(y) OVER product AS y
    FROM observations
    WINDOW product AS (PARTITION BY main_category, product_id)
    QUALIFY count(*) OVER product >= 2
)
SELECT main_category, count(DISTINCT product_id) AS product_count, count(*) AS observation_count,
       if(abs(sum(x * y) / sum(x * x)) <= 1e-9, 0, sum(x * y) / sum(x * x)) AS elasticity
FROM centred GROUP BY ALL
