WITH marked AS (
    SELECT *, event_time > lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time)
                           + INTERVAL 30 MINUTES AS after_pause
    FROM live WHERE user_id IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY user_id ORDER BY event_time) AS visit
    FROM marked
)
SELECT user_id, min(event_time) AS started_at, max(event_time) AS ended_at,
       count(*) AS event_count, count(*) FILTER (event_type = 'purchase') AS purchases
FROM numbered GROUP BY user_id, visit
