WITH activity AS (
    SELECT user_id, date_trunc('week', event_day)::DATE AS week,
           min(week) OVER (PARTITION BY user_id) AS cohort_week
    FROM history WHERE user_id IS NOT NULL
)
SELECT cohort_week, ((week - cohort_week) // 7)::INTEGER AS week_offset,
       count(DISTINCT user_id) AS active_users, cohort_size, active_users / cohort_size AS retention
FROM activity
JOIN (SELECT cohort_week, count(DISTINCT user_id) AS cohort_size FROM activity GROUP BY ALL)
    USING (cohort_week)
GROUP BY cohort_week, week_offset, cohort_size
