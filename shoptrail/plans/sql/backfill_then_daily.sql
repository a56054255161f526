WITH backfilled AS (
    SELECT * EXCLUDE (origin, happened_at) FROM routed_rows
    WHERE origin = 'history' AND happened_at <= TIMESTAMP '2024-01-15'
),
loaded AS (
    SELECT * EXCLUDE (origin, happened_at) FROM routed_rows
    WHERE origin = 'live' AND happened_at::DATE BETWEEN DATE '2024-01-15' AND DATE '2024-01-19'
),
published AS (FROM backfilled UNION ALL (FROM loaded EXCEPT FROM backfilled)),
ml AS (
    SELECT DISTINCT * REPLACE ('ml_data' AS dataset) FROM published
    WHERE dataset = 'core_data'
      AND regexp_full_match(main_category, '[\x00-\x20]*((?i:nan)|[+-]NaN)[\x00-\x20]*') IS NOT true
)
SELECT dataset, event_time::DATE AS event_day, count(*) AS row_count
FROM (FROM published UNION ALL FROM ml) GROUP BY ALL
