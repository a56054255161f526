WITH loaded AS (
    SELECT DISTINCT * EXCLUDE (object_name),
           string_split(coalesce(category_code, 'unknown.unknown.unknown'), '.')[:3] AS levels
    FROM good_lines WHERE event_time IS NOT NULL
),
published AS (
    SELECT 'core_data' AS dataset, event_time
    FROM (SELECT DISTINCT * EXCLUDE (category_code) FROM loaded)
    UNION ALL
    SELECT 'revenue_data', event_time
    FROM (SELECT DISTINCT event_time, product_id, levels[:2], brand, price FROM loaded)
    UNION ALL
    SELECT 'free_product_data', NULL
    FROM (SELECT DISTINCT product_id, brand FROM loaded WHERE price = 0)
    UNION ALL
    SELECT 'error_values', event_time FROM loaded
    WHERE event_type IS NULL OR product_id IS NULL OR category_id IS NULL OR category_code IS NULL
       OR brand IS NULL OR price IS NULL OR isnan(price) OR user_id IS NULL OR user_session IS NULL
)
SELECT dataset, event_time::DATE AS event_day, count(*) AS row_count FROM published GROUP BY ALL
