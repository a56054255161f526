WITH buyers AS (
    SELECT user_id, (max(max(event_day)) OVER () - max(event_day))::INTEGER AS recency_days,
           count(DISTINCT event_day) AS purchase_days, sum(cents)::BIGINT AS spend_cents,
           count(*) OVER () AS total
    FROM history_sales WHERE user_id IS NOT NULL GROUP BY user_id
)
SELECT * EXCLUDE (total),
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // total)::INTEGER AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY purchase_days) - 1) // total)::INTEGER AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY spend_cents) - 1) // total)::INTEGER AS m_score
FROM buyers
