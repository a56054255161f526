SELECT *, count(*) - 1 AS copies_removed FROM warehouse_core GROUP BY ALL
