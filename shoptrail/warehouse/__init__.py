"""Table storage: the warehouse, its staging area, and idempotent writes."""
