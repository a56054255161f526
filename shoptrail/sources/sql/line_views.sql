-- Archived CSV lines cut into fields, checked, and typed.
split_lines AS (
    SELECT *,
           line_no = min(line_no) OVER (PARTITION BY object_name) AS is_header,
           CASE WHEN regexp_full_match(',' || line_text, '(?s)(,("([^"\\]|\\.)*"|[^,"]*))+') THEN [
               if(regexp_full_match(text, ' *'), NULL, text) FOR text IN [
                   if(raw[1] = '"', regexp_replace(raw[2:-2], '\\(["\\])', '\1', 'g'), raw)
                   FOR raw IN
                   regexp_extract_all(',' || line_text, '(?s),("([^"\\]|\\.)*"|[^,"]*)', 1)
               ]
           ] END AS fields
    FROM staged_lines
),
headers AS (SELECT object_name, fields AS names FROM split_lines WHERE is_header),
body_lines AS (SELECT * FROM split_lines JOIN headers USING (object_name) WHERE NOT is_header),
cells AS (
    SELECT *,
           if(regexp_full_match(text, '[+-]?\d+'), TRY_CAST(text AS BIGINT), NULL) AS as_bigint,
           if(regexp_full_match(text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN'),
              TRY_CAST(text AS DOUBLE), NULL) AS as_double,
           if(regexp_full_match(text, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:[0-5]\d\.\d{3}Z'),
              TRY_CAST(text[:-2] AS TIMESTAMP), NULL) AS as_timestamp
    FROM (
        SELECT object_name, line_no, unnest(names) AS name, unnest(fields) AS text,
               generate_subscripts(names, 1) AS position
        FROM body_lines WHERE len(fields) = len(names)
    )
),
typed_lines AS (
    SELECT object_name, line_no,
           max(as_timestamp) FILTER (name = 'event_time') AS event_time,
           max(text) FILTER (name = 'event_type') AS event_type,
           max(as_bigint) FILTER (name = 'product_id') AS product_id,
           max(as_bigint) FILTER (name = 'category_id') AS category_id,
           max(text) FILTER (name = 'category_code') AS category_code,
           max(text) FILTER (name = 'brand') AS brand,
           max(as_double) FILTER (name = 'price') AS price,
           max(as_bigint) FILTER (name = 'user_id') AS user_id,
           max(text) FILTER (name = 'user_session') AS user_session,
           bool_or(text IS NOT NULL AND CASE
               WHEN name = 'event_time' THEN as_timestamp IS NULL
               WHEN name = 'price' THEN as_double IS NULL
               WHEN name IN ('product_id', 'category_id', 'user_id') THEN as_bigint IS NULL
               ELSE false
           END) AS has_misfit
    FROM cells GROUP BY ALL
),
checked_lines AS (
    SELECT * EXCLUDE (names, fields, is_header, has_misfit),
           CASE
               WHEN list_has_all(names, [
                   'event_time', 'event_type', 'product_id', 'category_id', 'category_code',
                   'brand', 'price', 'user_id', 'user_session'
               ]) IS NOT true THEN 'header'
               WHEN len(fields) IS DISTINCT FROM len(names) THEN 'shape'
               WHEN has_misfit THEN 'value'
           END AS reason
    FROM body_lines LEFT JOIN typed_lines USING (object_name, line_no)
),
good_lines AS (
    SELECT * EXCLUDE (line_no, line_text, reason) FROM checked_lines WHERE reason IS NULL
)
