"""Detect inconsistent attributes and price outliers across each product's events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.datasets.extract import deduplicate_events
from shoptrail.functions.actions import has
from shoptrail.functions.prices import is_finite, is_free, is_positive
from shoptrail.operators.ordered import exact_quantiles
from shoptrail.operators.skew import salted_join
from shoptrail.schemas import EVENTS
from shoptrail.session import materialize


def find_conflicting_attributes(source_df: DataFrame) -> DataFrame:
    """Return products with conflicting brands or category codes, with the most frequent value."""
    most_frequent_value = F.min(F.struct(-F.col("count"), "value"))["value"]
    return (
        deduplicate_events(source_df.filter(has("product_id")))
        .unpivot("product_id", ["brand", "category_code"], "attribute", "value")
        .filter(has("value"))
        .groupBy("product_id", "attribute", "value")
        .count()
        .groupBy("product_id", "attribute")
        .agg(
            F.count("*").alias("value_count"),
            F.sum("count").alias("event_count"),
            most_frequent_value.alias("top_value"),
            F.max("count").alias("top_count"),
        )
        .filter("value_count > 1")
    )


def find_mispriced_events(source_df: DataFrame, factor: float = 10) -> DataFrame:
    """Return events priced below zero or over ``factor`` times above or below the product median.

    Outliers are detected on counts aggregated by product and price, then joined back to the source
    to retrieve only the matching events.
    """
    priced_df = source_df.filter(has("product_id") & is_finite() & ~is_free())
    counts_df = materialize(
        deduplicate_events(priced_df).groupBy("product_id", "price").count()
    )
    positive_df = counts_df.filter(is_positive())
    medians_df = exact_quantiles(
        positive_df, ["product_id"], "price", "count", usual_price=50
    )
    price = F.col("price")
    median_price = F.col("usual_price")
    reason = (
        F.when(price < 0, "negative")
        .when(price > median_price * factor, "high")
        .when(price * factor < median_price, "low")
    )
    flagged_df = salted_join(
        counts_df, materialize(medians_df), ["product_id"]
    ).withColumn("reason", reason)
    outliers_df = materialize(flagged_df.filter(has("reason")).drop("count"))
    mispriced_df = deduplicate_events(
        salted_join(priced_df, outliers_df, ["product_id", "price"])
    )
    return mispriced_df.select(*EVENTS.names, "usual_price", "reason")
