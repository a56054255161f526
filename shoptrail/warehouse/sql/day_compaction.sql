SELECT * EXCLUDE (feed_id, received_at, discount, referrer),
       coalesce(event_time < TIMESTAMP '2024-01-16', false) AS closed,
       count(DISTINCT date_trunc('hour', received_at)) OVER its_day AS files_before,
       least(files_before, if(closed, ceil(count(*) OVER its_day / 100000), NULL))::BIGINT
           AS files_after
FROM events_feed
WINDOW its_day AS (PARTITION BY event_time::DATE)
