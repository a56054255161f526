FROM warehouse_core UNION ALL (FROM live_core EXCEPT FROM warehouse_core)
