"""Forward-fill missing event attributes with the product's last known values."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.datasets.extract import clean_source_rows
from shoptrail.functions.actions import has
from shoptrail.functions.faults import has_missing_value
from shoptrail.functions.prices import normalise_zero
from shoptrail.operators.ordered import (
    RunningAggregate,
    time_band,
    with_running_aggregates,
)
from shoptrail.operators.skew import when_hot_key, salted_join
from shoptrail.schemas import EVENTS, subset
from shoptrail.session import materialize

FILL_COLUMNS = ("category_code", "brand", "price")
_PRODUCT_TIME_KEYS = ["product_id", "event_time"]


def _get_last_known_values(events_df: DataFrame) -> DataFrame:
    """Return the last known attribute values for each product and timestamp with missing data."""
    attributes_df = materialize(
        events_df.filter(has("product_id"))
        .groupBy(*_PRODUCT_TIME_KEYS)
        .agg(
            F.bool_or(~has(*FILL_COLUMNS)).alias("has_gap"),
            *[F.max(c).alias(c) for c in FILL_COLUMNS],
        )
    ).withColumns(
        {name: F.when(has(name), F.struct("event_time", name)) for name in FILL_COLUMNS}
    )
    aggregates = {name: RunningAggregate(F.max, name) for name in FILL_COLUMNS}
    band = when_hot_key(time_band(), attributes_df, ["product_id"])
    return (
        with_running_aggregates(
            attributes_df, ["product_id"], ["event_time"], band, **aggregates
        )
        .filter("has_gap")
        .select(
            *_PRODUCT_TIME_KEYS,
            *[F.col(f"{name}.{name}").alias(f"known_{name}") for name in FILL_COLUMNS],
        )
    )


def forward_fill_attributes(source_df: DataFrame) -> DataFrame:
    """Return events missing a category code, brand or price, forward-filled where possible.

    Each missing value is filled with the product's latest non-null value at or before the event
    time. Ties resolve to the maximum value. ``filled_count`` is the number of values filled.
    """
    events_df = clean_source_rows(source_df)
    price = F.when(~F.isnan("price"), normalise_zero())
    incomplete_df = materialize(
        events_df.filter(has_missing_value(subset(EVENTS, *FILL_COLUMNS))).distinct()
    )
    last_known_df = _get_last_known_values(events_df.withColumn("price", price))
    fill_flags = [
        F.expr(f"int({name} IS NULL AND known_{name} IS NOT NULL)")
        for name in FILL_COLUMNS
    ]
    return (
        salted_join(incomplete_df, last_known_df, _PRODUCT_TIME_KEYS, "left")
        .withColumn("price", price)
        .withColumn("filled_count", sum(fill_flags))
        .withColumns({name: F.coalesce(name, f"known_{name}") for name in FILL_COLUMNS})
        .select(*EVENTS.names, "filled_count")
    )
