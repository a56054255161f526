SELECT * EXCLUDE (object_name), DATE '2024-01-16' AS batch_date
FROM good_lines WHERE starts_with(object_name, 'extracted_data_2024-01-16.csv/')
