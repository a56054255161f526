SELECT window_start, count(*) AS row_count,
       count(*) FILTER (
           event_type IS NULL OR product_id IS NULL OR category_id IS NULL OR category_code IS NULL
           OR brand IS NULL OR price IS NULL OR isnan(price) OR user_id IS NULL
           OR user_session IS NULL
       ) AS error_count,
       row_count >= 10 AND error_count * 2 > row_count AS alert
FROM (
    SELECT *, time_bucket(INTERVAL 15 MINUTES, event_time)
              - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM staged_rows WHERE origin = 'live' AND event_time IS NOT NULL
)
GROUP BY window_start
