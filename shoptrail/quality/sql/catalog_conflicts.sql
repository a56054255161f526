WITH counted AS (
    SELECT product_id, attribute, value, count(*) AS seen
    FROM history UNPIVOT (value FOR attribute IN (brand, category_code))
    WHERE product_id IS NOT NULL GROUP BY ALL
)
SELECT product_id, attribute, count(*) AS value_count, sum(seen)::BIGINT AS event_count,
       first(value ORDER BY seen DESC, value) AS top_value, max(seen) AS top_count
FROM counted GROUP BY ALL HAVING value_count >= 2
