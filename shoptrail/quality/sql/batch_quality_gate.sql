WITH days AS (
    SELECT event_day, count(*) AS event_count,
           count(*) FILTER (
               product_id IS NULL OR user_id IS NULL OR user_session IS NULL
               OR price IS NULL OR NOT isfinite(price) OR price < 0
           ) AS invalid_count
    FROM history GROUP BY ALL
),
compared AS (
    SELECT *, (
        SELECT coalesce(sum(event_count), 0)::BIGINT FROM days AS earlier
        WHERE days.event_day - earlier.event_day BETWEEN 1 AND 7
    ) AS prior_count
    FROM days
)
SELECT *,
       CASE
           WHEN invalid_count * 10 > event_count THEN 'invalid'
           WHEN event_count * 14 < prior_count THEN 'low_volume'
           ELSE 'pass'
       END AS verdict
FROM compared
