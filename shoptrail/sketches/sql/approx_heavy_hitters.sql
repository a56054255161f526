SELECT key_column, key_value, count(*) AS row_count
FROM (FROM events_history UNION ALL FROM events_live)
    UNPIVOT (key_value FOR key_column IN (product_id, user_id))
GROUP BY key_column, key_value
QUALIFY row_count * 200 >= sum(row_count) OVER (PARTITION BY key_column)
