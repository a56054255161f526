WITH stored AS (FROM warehouse_core WHERE event_time IS NOT NULL),
kinds AS (
    SELECT event_time, 'both' AS kind FROM (FROM live_core INTERSECT FROM stored)
    UNION ALL SELECT event_time, 'source' FROM (FROM live_core EXCEPT FROM stored)
    UNION ALL SELECT event_time, 'warehouse' FROM (FROM stored EXCEPT FROM live_core)
    UNION ALL SELECT event_time, 'copy' FROM (FROM stored EXCEPT ALL SELECT DISTINCT * FROM stored)
)
SELECT event_time::DATE AS event_day,
       count(*) FILTER (kind = 'both') AS matched,
       count(*) FILTER (kind = 'source') AS source_only,
       count(*) FILTER (kind = 'warehouse') AS warehouse_only,
       count(*) FILTER (kind = 'copy') AS surplus_copies
FROM kinds GROUP BY ALL
