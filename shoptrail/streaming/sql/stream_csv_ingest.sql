SELECT object_name, count(*) AS row_count, min(event_time) AS first_time,
       max(event_time) AS last_time
FROM good_lines GROUP BY ALL
