WITH lost AS (
    FROM warehouse_core
    EXCEPT
    SELECT * EXCLUDE (origin) FROM core_rows
    WHERE origin = 'history' AND event_time <= TIMESTAMP '2024-01-15'
)
SELECT *, true AS in_live FROM (FROM lost INTERSECT FROM live_core)
UNION ALL
SELECT *, false FROM (FROM lost EXCEPT FROM live_core)
