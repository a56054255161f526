SELECT event_time, product_id, main_category, sub_category, brand, price FROM warehouse_core
