WITH batch AS (
    SELECT * EXCLUDE (origin, happened_at) FROM routed_rows
    WHERE origin = 'live' AND happened_at::DATE = DATE '2024-01-15'
),
held AS (
    (FROM batch LIMIT 0) UNION ALL BY NAME SELECT 'core_data' AS dataset, * FROM warehouse_core
),
published AS (FROM held UNION ALL (FROM batch EXCEPT FROM held)),
ml AS (
    SELECT DISTINCT * REPLACE ('ml_data' AS dataset) FROM published
    WHERE dataset = 'core_data'
      AND regexp_full_match(main_category, '[\x00-\x20]*((?i:nan)|[+-]NaN)[\x00-\x20]*') IS NOT true
),
finished AS (SELECT dataset, count(*) AS total FROM (FROM published UNION ALL FROM ml) GROUP BY ALL)
SELECT dataset,
       if(dataset = 'core_data', (SELECT count(*) FROM held), 0) AS rows_before,
       if(dataset = 'core_data', coalesce(total, 0), 0) AS rows_at_stop,
       coalesce(total, 0) AS rows_after
FROM (
    VALUES ('core_data'), ('revenue_data'), ('free_product_data'), ('error_values'), ('ml_data')
) AS datasets(dataset)
LEFT JOIN finished USING (dataset)
