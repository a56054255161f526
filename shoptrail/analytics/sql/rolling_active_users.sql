WITH user_days AS (
    SELECT DISTINCT user_id, event_day AS day, min(event_day) OVER (PARTITION BY user_id) AS joined
    FROM wide_rows WHERE origin <> 'feed' AND event_time IS NOT NULL AND user_id IS NOT NULL
)
SELECT event_day,
       count(DISTINCT user_id) FILTER (joined = event_day) AS new_users,
       count(DISTINCT user_id) FILTER (day = event_day) AS users_1d,
       count(DISTINCT user_id) FILTER (day > event_day - 7) AS users_7d,
       count(DISTINCT user_id) AS users_30d
FROM (SELECT DISTINCT day AS event_day FROM user_days)
JOIN user_days ON day BETWEEN event_day - 29 AND event_day
GROUP BY ALL
