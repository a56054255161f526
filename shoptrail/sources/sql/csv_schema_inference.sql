SELECT object_name, position::INTEGER AS position, column_name,
       CASE
           WHEN count(text) = 0 THEN 'string'
           WHEN count(as_bigint) = count(text) THEN 'bigint'
           WHEN count(as_double) = count(text) THEN 'double'
           WHEN count(as_timestamp) = count(text) THEN 'timestamp'
           ELSE 'string'
       END AS inferred_type,
       count(text) AS value_count
FROM (
    SELECT object_name, unnest(names) AS column_name, generate_subscripts(names, 1) AS position
    FROM headers
) LEFT JOIN cells USING (object_name, position)
GROUP BY ALL
