WITH brands AS (
    SELECT date_trunc('month', event_day)::DATE AS month_start, main_category, brand,
           count(*) AS sales, sum(cents)::BIGINT AS revenue_cents
    FROM history_sales GROUP BY ALL
),
shares AS (
    SELECT *, revenue_cents / nullif(sum(revenue_cents) OVER market, 0) AS share
    FROM brands WINDOW market AS (PARTITION BY month_start, main_category)
)
SELECT *, row_number() OVER (
    PARTITION BY month_start, main_category ORDER BY revenue_cents DESC, brand
)::INTEGER AS position
FROM shares WHERE brand IS NOT NULL QUALIFY position <= 10
