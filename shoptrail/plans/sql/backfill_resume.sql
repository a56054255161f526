WITH copies AS (
    SELECT *, count(*) AS copies FROM staged_rows
    WHERE origin = 'history' AND event_time <= TIMESTAMP '2024-01-15' GROUP BY ALL
),
weeks AS (
    SELECT date_trunc('week', event_time)::DATE AS week_start,
           sum(copies)::BIGINT AS source_rows, count(*) AS staged_rows
    FROM copies GROUP BY ALL
)
SELECT *, if(row_number() OVER (ORDER BY week_start) * 2 <= count(*) OVER (), 1, 2) AS attempt
FROM weeks
