SELECT *, event_time::DATE + 1 AS batch_date
FROM live_core
WHERE event_time::DATE NOT IN (
    SELECT event_time::DATE FROM warehouse_core WHERE event_time IS NOT NULL
)
