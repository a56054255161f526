SELECT product_id, category_code, main_category, sub_category, subsub_category
FROM wide_rows WHERE origin = 'history'
