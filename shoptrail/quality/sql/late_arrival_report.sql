WITH arrivals AS (
    SELECT * EXCLUDE (received_at), min(received_at) AS arrival, count(*) AS deliveries
    FROM wide_rows WHERE origin = 'feed' AND event_time IS NOT NULL GROUP BY ALL
),
days AS (
    SELECT event_day, count(*) AS event_count, sum(deliveries)::BIGINT AS delivery_count,
           count(*) FILTER (arrival > event_day + 1 + TIME '09:11:00') AS missed_count,
           list_sort(list((epoch_us(arrival) - epoch_us(event_time)) / 1e6)) AS delays
    FROM arrivals GROUP BY ALL
)
SELECT * EXCLUDE (delays),
       delays[(event_count + 1) // 2] AS median_delay,
       delays[(event_count * 99 + 99) // 100] AS p99_delay,
       delays[-1] AS max_delay
FROM days
