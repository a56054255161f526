WITH arrivals AS (
    SELECT * EXCLUDE (received_at, category_code), min(received_at) AS arrival
    FROM wide_rows WHERE origin = 'feed' AND event_time IS NOT NULL GROUP BY ALL
),
added AS (
    SELECT arrival::DATE + (arrival::TIME > TIME '09:11:00')::INTEGER AS run_date, event_day,
           count(*) AS rows_added
    FROM arrivals GROUP BY ALL
)
SELECT *, sum(rows_added) OVER (PARTITION BY event_day ORDER BY run_date)::BIGINT AS rows_total
FROM added
