WITH published AS (
    SELECT * EXCLUDE (origin, happened_at) FROM routed_rows
    WHERE origin = 'history' AND happened_at <= TIMESTAMP '2024-01-15'
)
FROM published
UNION ALL
SELECT DISTINCT * REPLACE ('ml_data' AS dataset) FROM published
WHERE dataset = 'core_data'
  AND regexp_full_match(main_category, '[\x00-\x20]*((?i:nan)|[+-]NaN)[\x00-\x20]*') IS NOT true
