SELECT object_name, size_bytes,
       if(starts_with(found, '0000'), NULL, TRY_CAST(found AS DATE)) AS batch_date,
       (DATE '2024-01-16' - batch_date)::INTEGER AS age_days,
       age_days >= 0 IS true AS expired_0,
       age_days >= 30 IS true AS expired_30
FROM (SELECT *, regexp_extract(object_name, '\d{4}-\d\d-\d\d') AS found FROM cache_objects)
