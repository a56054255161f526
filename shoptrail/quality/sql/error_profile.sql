SELECT event_day, column_name, count(*) AS row_count,
       count(*) FILTER (text IS NULL) AS null_count,
       count(*) FILTER (regexp_full_match(text, ' *')) AS blank_count,
       count(*) FILTER (column_name = 'price' AND contains(text, 'nan')) AS nan_count,
       count(DISTINCT text) FILTER (
           NOT regexp_full_match(text, ' *')
           AND NOT (column_name = 'price' AND contains(text, 'nan'))
       ) AS distinct_count
FROM (
    SELECT event_time::DATE AS event_day, COLUMNS(*)::VARCHAR
    FROM (SELECT * REPLACE (if(price = 0, 0, price) AS price) FROM events_history)
) UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (event_day))))
GROUP BY ALL
