FROM warehouse_core
WHERE (event_time::DATE BETWEEN DATE '2024-01-12' AND DATE '2024-01-14') IS NOT true
UNION ALL
FROM live_core WHERE event_time::DATE BETWEEN DATE '2024-01-12' AND DATE '2024-01-14'
