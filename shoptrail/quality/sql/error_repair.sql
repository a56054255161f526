WITH seen AS (SELECT * REPLACE (if(isnan(price), NULL, price) AS price) FROM history),
codes AS (
    SELECT product_id, event_time, max(category_code) AS known_code
    FROM seen WHERE category_code IS NOT NULL GROUP BY ALL
),
brands AS (
    SELECT product_id, event_time, max(brand) AS known_brand
    FROM seen WHERE brand IS NOT NULL GROUP BY ALL
),
prices AS (
    SELECT product_id, event_time, max(price) AS known_price
    FROM seen WHERE price IS NOT NULL GROUP BY ALL
)
SELECT event_time, event_type, product_id, category_id,
       coalesce(category_code, known_code) AS category_code,
       coalesce(brand, known_brand) AS brand,
       coalesce(price, known_price) AS price,
       user_id, user_session,
       (seen.category_code IS NULL AND known_code IS NOT NULL)::INTEGER
           + (seen.brand IS NULL AND known_brand IS NOT NULL)::INTEGER
           + (seen.price IS NULL AND known_price IS NOT NULL)::INTEGER AS filled_count
FROM seen
ASOF LEFT JOIN codes USING (product_id, event_time)
ASOF LEFT JOIN brands USING (product_id, event_time)
ASOF LEFT JOIN prices USING (product_id, event_time)
WHERE seen.category_code IS NULL OR seen.brand IS NULL OR seen.price IS NULL
