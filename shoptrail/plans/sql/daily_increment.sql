WITH batch AS (
    SELECT * EXCLUDE (origin, happened_at) FROM routed_rows
    WHERE origin = 'live' AND happened_at::DATE = DATE '2024-01-15'
),
held AS (
    (FROM batch LIMIT 0) UNION ALL BY NAME SELECT 'core_data' AS dataset, * FROM warehouse_core
),
published AS (FROM held UNION ALL (FROM batch EXCEPT FROM held))
FROM published
UNION ALL
SELECT DISTINCT * REPLACE ('ml_data' AS dataset) FROM published
WHERE dataset = 'core_data'
  AND regexp_full_match(main_category, '[\x00-\x20]*((?i:nan)|[+-]NaN)[\x00-\x20]*') IS NOT true
