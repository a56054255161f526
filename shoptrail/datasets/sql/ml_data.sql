SELECT DISTINCT * FROM warehouse_core
WHERE regexp_full_match(main_category, '[\x00-\x20]*((?i:nan)|[+-]NaN)[\x00-\x20]*') IS NOT true
