"""Column expressions for user events. Types match exactly: ``Purchase`` is not ``purchase``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from shoptrail.functions.prices import is_valid_price
from shoptrail.functions.text import is_blank

VIEW = "view"
CART = "cart"
REMOVAL = "remove_from_cart"
PURCHASE = "purchase"

# Trackers reuse session IDs across accounts, so the session key includes the user ID.
SESSION_KEY = ("user_id", "user_session")
# Grouping keys for product interactions per session, and per user across all sessions.
SESSION_PRODUCT_KEY = (*SESSION_KEY, "product_id")
USER_PRODUCT_KEY = ("user_id", "product_id")


def is_event_type(*event_types: str) -> Column:
    """Return true for events of any of the given types."""
    return F.col("event_type").isin(*event_types)


def event_time_if_type(*event_types: str) -> Column:
    """Return the event time for events of the given types, otherwise null."""
    return F.when(is_event_type(*event_types), F.col("event_time"))


def is_sale() -> Column:
    """Return true for purchases with a finite, non-negative price."""
    return is_event_type(PURCHASE) & is_valid_price()


def has(*columns: str) -> Column:
    """Return true where all the given columns are non-null."""
    return F.expr(" AND ".join(f"{column} IS NOT NULL" for column in columns))


def in_session() -> Column:
    """Return true for events with both a user ID and a non-blank session ID."""
    return has(*SESSION_KEY) & ~is_blank("user_session")
