SELECT (3 - bit_count(grouping(event_day, main_category, sub_category)))::INTEGER AS depth,
       event_day, main_category, sub_category,
       count(*) AS sales, sum(price) AS revenue, count(DISTINCT user_id) AS buyers
FROM history_sales
GROUP BY ROLLUP (event_day, main_category, sub_category) HAVING sales > 0
