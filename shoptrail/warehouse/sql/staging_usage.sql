WITH dated AS (
    SELECT *, regexp_extract(object_name, '\d{4}-\d\d-\d\d') AS found,
           if(starts_with(found, '0000'), NULL, TRY_CAST(found AS DATE)) AS batch_date
    FROM cache_objects
)
SELECT regexp_replace(split_part(object_name, '/', 1), '\d+', '#', 'g') AS dataset,
       CASE
           WHEN batch_date <= DATE '2024-01-16' THEN 'expired'
           WHEN batch_date IS NOT NULL THEN 'expires_later'
           WHEN regexp_matches(
               object_name, '^h_((extracted|core|revenue|free_product)_data|error_values)\.csv'
           ) THEN 'after_backfill'
           ELSE 'orphaned'
       END AS fate,
       count(*) AS object_count, sum(size_bytes)::BIGINT AS total_bytes,
       min(last_modified) AS oldest_change
FROM dated GROUP BY ALL
