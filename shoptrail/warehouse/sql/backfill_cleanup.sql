SELECT * FROM cache_objects
WHERE regexp_matches(
    object_name, '^h_((extracted|core|revenue|free_product)_data|error_values)\.csv'
)
