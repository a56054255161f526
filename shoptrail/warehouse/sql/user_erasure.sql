WITH dormant AS (
    SELECT user_id FROM history GROUP BY ALL HAVING max(event_time) < TIMESTAMP '2023-11-17'
), remaining AS (
    SELECT * EXCLUDE (origin, happened_at) FROM routed_rows ANTI JOIN dormant USING (user_id)
    WHERE origin = 'history' AND dataset IN ('core_data', 'error_values')
)
FROM remaining
UNION ALL
SELECT DISTINCT * REPLACE ('ml_data' AS dataset) FROM remaining
WHERE dataset = 'core_data'
  AND regexp_full_match(main_category, '[\x00-\x20]*((?i:nan)|[+-]NaN)[\x00-\x20]*') IS NOT true
