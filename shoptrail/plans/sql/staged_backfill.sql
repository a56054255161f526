WITH published AS (
    SELECT * EXCLUDE (origin, happened_at) FROM routed_rows
    WHERE origin = 'history' AND happened_at <= TIMESTAMP '2024-01-15'
)
SELECT dataset, event_time::DATE AS event_day,
       count(*) FILTER (NOT after) AS rows_at_failure, count(*) FILTER (after) AS rows_after
FROM (
    SELECT 'core_data' AS dataset, event_time, false AS after FROM warehouse_core
    UNION ALL
    SELECT dataset, event_time, true FROM published
    UNION ALL
    SELECT 'ml_data', event_time, true
    FROM (SELECT DISTINCT * FROM published WHERE dataset = 'core_data')
    WHERE regexp_full_match(main_category, '[\x00-\x20]*((?i:nan)|[+-]NaN)[\x00-\x20]*') IS NOT true
)
GROUP BY ALL
