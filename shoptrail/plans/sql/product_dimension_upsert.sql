WITH versions AS (
    SELECT version, product_id, min(event_time) AS first_seen, max(event_time) AS last_seen,
           last(category_id ORDER BY event_time, category_id)
               FILTER (category_id IS NOT NULL) AS category_id,
           last(category_code ORDER BY event_time, category_code)
               FILTER (category_code IS NOT NULL) AS category_code,
           last(brand ORDER BY event_time, brand) FILTER (brand IS NOT NULL) AS brand,
           last(price ORDER BY event_time, price) FILTER (isfinite(price)) AS price
    FROM staged_rows
    JOIN (VALUES ('old', 'history'), ('new', 'history'), ('new', 'live')) AS uses(version, origin)
        USING (origin)
    WHERE event_time IS NOT NULL AND product_id IS NOT NULL
    GROUP BY ALL
),
earlier AS (SELECT * EXCLUDE (version) FROM versions WHERE version = 'old'),
later AS (SELECT * EXCLUDE (version) FROM versions WHERE version = 'new')
SELECT *, 'unchanged' AS change_type FROM (FROM later INTERSECT FROM earlier)
UNION ALL
SELECT *, if(product_id IN (SELECT product_id FROM earlier), 'updated', 'inserted')
FROM (FROM later EXCEPT FROM earlier)
