SELECT product_id, brand, price
FROM (SELECT DISTINCT * FROM staged_rows WHERE origin = 'history' AND price = 0)
