SELECT * EXCLUDE (total),
       CASE
           WHEN (cumulative_cents - revenue_cents) * 100 < total * 80 THEN 'A'
           WHEN (cumulative_cents - revenue_cents) * 100 < total * 95 THEN 'B'
           ELSE 'C'
       END AS revenue_class
FROM (
    SELECT *, row_number() OVER ranking AS position,
           sum(revenue_cents) OVER ranking::BIGINT AS cumulative_cents,
           sum(revenue_cents) OVER () AS total
    FROM (
        SELECT product_id, sum(cents)::BIGINT AS revenue_cents
        FROM history_sales WHERE product_id IS NOT NULL GROUP BY ALL
    )
    WINDOW ranking AS (ORDER BY revenue_cents DESC, product_id)
)
