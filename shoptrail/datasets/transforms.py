"""DataFrame transformations that build the five warehouse datasets."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.categories import category_levels
from shoptrail.functions.prices import is_free
from shoptrail.functions.text import is_nan_string
from shoptrail.operators.rows import Deduplicator, deduplicate_rows, incomplete_rows
from shoptrail.schemas import CORE, EVENTS, FREE_PRODUCTS, REVENUE, require_columns


def build_core_rows(events: DataFrame) -> DataFrame:
    """Return one row per event, with the category path flattened into three levels."""
    require_columns(events, EVENTS.names)
    return events.withColumns(category_levels()).select(*CORE.names)


def build_revenue_rows(core_df: DataFrame) -> DataFrame:
    """Select the revenue analysis columns from all core rows, regardless of event type."""
    require_columns(core_df, REVENUE.names)
    return core_df.select(*REVENUE.names)


def build_free_product_rows(
    events: DataFrame, distinct: Deduplicator = deduplicate_rows
) -> DataFrame:
    """Return the product, brand and price of each distinct zero-price event."""
    require_columns(events, FREE_PRODUCTS.names)
    return distinct(events.filter(is_free())).select(*FREE_PRODUCTS.names)


def build_ml_rows(
    core_df: DataFrame, distinct: Deduplicator = deduplicate_rows
) -> DataFrame:
    """Deduplicate core rows, excluding those whose main category a model would parse as NaN."""
    require_columns(core_df, CORE.names)
    return distinct(core_df.filter(~is_nan_string(F.col("main_category"))))


# Tables loaded directly from events. The ML table is derived from the published core table.
EVENT_TRANSFORMS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "core_data": build_core_rows,
    "revenue_data": lambda events: build_revenue_rows(build_core_rows(events)),
    "free_product_data": build_free_product_rows,
    "error_values": incomplete_rows,
}
