"""Reports on revenue, prices, customers, sessions and baskets.

Each report takes raw source rows and filters them before cleaning, so that predicates are pushed
down to the scan and only the required rows are deduplicated.
"""
