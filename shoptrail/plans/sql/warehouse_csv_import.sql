-- The cells are those of warehouse_lines.
WITH layouts(dataset, wanted) AS (
    VALUES
        ('core_data', ['event_time', 'event_type', 'product_id', 'category_id', 'main_category',
            'sub_category', 'subsub_category', 'brand', 'price', 'user_id', 'user_session']),
        ('revenue_data', ['event_time', 'product_id', 'main_category', 'sub_category', 'brand',
            'price']),
        ('free_product_data', ['product_id', 'brand', 'price']),
        ('error_values', ['event_time', 'event_type', 'product_id', 'category_id', 'category_code',
            'brand', 'price', 'user_id', 'user_session'])
), imported AS (
    SELECT dataset,
           max(as_timestamp) FILTER (name = 'event_time') AS event_time,
           max(text) FILTER (name = 'event_type') AS event_type,
           max(as_bigint) FILTER (name = 'product_id') AS product_id,
           max(as_bigint) FILTER (name = 'category_id') AS category_id,
           max(text) FILTER (name = 'category_code') AS category_code,
           max(text) FILTER (name = 'main_category') AS main_category,
           max(text) FILTER (name = 'sub_category') AS sub_category,
           max(text) FILTER (name = 'subsub_category') AS subsub_category,
           max(text) FILTER (name = 'brand') AS brand,
           max(as_double) FILTER (name = 'price') AS price,
           max(as_bigint) FILTER (name = 'user_id') AS user_id,
           max(text) FILTER (name = 'user_session') AS user_session
    FROM cells JOIN layouts ON starts_with(object_name, dataset || '.csv/part-') AND name IN wanted
    GROUP BY dataset, wanted, object_name, line_no
    HAVING count(DISTINCT name) = len(wanted) AND NOT bool_or(text IS NOT NULL AND CASE
        WHEN name = 'event_time' THEN as_timestamp IS NULL
        WHEN name = 'price' THEN as_double IS NULL
        WHEN name IN ('product_id', 'category_id', 'user_id') THEN as_bigint IS NULL
        ELSE false
    END)
)
SELECT *, count(*) AS copies FROM imported GROUP BY ALL
