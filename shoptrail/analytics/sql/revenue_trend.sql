WITH calendar AS (
    SELECT main_category, unnest((
        SELECT generate_series(min(event_day), max(event_day), INTERVAL 1 DAY) FROM history_sales
    ))::DATE AS event_day
    FROM (SELECT DISTINCT main_category FROM history_sales)
),
days AS (
    SELECT main_category, event_day, coalesce(sum(cents), 0)::BIGINT AS day_cents
    FROM calendar LEFT JOIN history_sales USING (main_category, event_day) GROUP BY ALL
),
totals AS (
    SELECT *, sum(day_cents) OVER (by_day ROWS 6 PRECEDING)::BIGINT AS week_cents,
           sum(day_cents) OVER by_day::BIGINT AS total_cents
    FROM days WINDOW by_day AS (PARTITION BY main_category ORDER BY event_day)
)
SELECT totals.*, (totals.week_cents - earlier.week_cents) / nullif(earlier.week_cents, 0) AS growth
FROM totals LEFT JOIN totals AS earlier
    ON earlier.main_category = totals.main_category AND earlier.event_day = totals.event_day - 7
