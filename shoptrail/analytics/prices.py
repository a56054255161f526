"""Price reports: free products, price history and elasticity."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.datasets.extract import deduplicate_events
from shoptrail.functions.actions import CART, PURCHASE, VIEW, has, is_event_type
from shoptrail.functions.categories import main_category
from shoptrail.functions.prices import (
    is_valid_price,
    is_free,
    is_positive,
    normalise_zero,
)
from shoptrail.operators.ordered import (
    exact_quantiles,
    time_band,
    with_next,
    with_previous,
)
from shoptrail.operators.skew import when_hot_key
from shoptrail.session import materialize

# An elasticity this close to zero is floating-point noise.
_EPSILON = 1e-9


def compute_median_prices(events: DataFrame) -> DataFrame:
    """Compute each product's ``usual_price``: the lower median of its finite positive prices."""
    return exact_quantiles(
        events.filter(is_positive()), ["product_id"], "price", usual_price=50
    )


def summarise_free_products(source: DataFrame) -> DataFrame:
    """Summarise zero-price events per product, valuing free purchases at the median price."""
    events = materialize(
        deduplicate_events(source.filter(has("product_id") & is_valid_price())).select(
            "product_id",
            "price",
            "event_time",
            is_event_type(PURCHASE).alias("is_purchase"),
        )
    )
    return (
        events.filter(is_free())
        .groupBy("product_id")
        .agg(
            F.count("*").alias("free_events"),
            F.count_if("is_purchase").alias("free_purchases"),
            F.min("event_time").alias("first_free"),
            F.max("event_time").alias("last_free"),
        )
        .join(compute_median_prices(events), "product_id", "left")
        .withColumn("value_given", F.col("free_purchases") * F.col("usual_price"))
    )


def build_price_periods(source: DataFrame) -> DataFrame:
    """Build each product's SCD Type 2 price history, using the highest price on tied timestamps."""
    partition_cols = ["product_id"]
    order_cols = ["valid_from"]
    priced_events = source.filter(has("event_time", "product_id") & is_valid_price())
    prices = priced_events.groupBy(
        "product_id", F.col("event_time").alias("valid_from")
    ).agg(F.max(normalise_zero()).alias("price"))
    time_bucket = when_hot_key(time_band("valid_from"), priced_events, partition_cols)
    lagged_prices = with_previous(
        prices, partition_cols, order_cols, time_bucket, previous_price="price"
    )
    changes = lagged_prices.filter("price IS DISTINCT FROM previous_price")
    periods = with_next(
        changes, partition_cols, order_cols, time_bucket, valid_to="valid_from"
    )
    return periods.select(
        "product_id", "valid_from", "valid_to", "price", "previous_price"
    )


def estimate_cart_rate_elasticity(source: DataFrame, min_views: int = 5) -> DataFrame:
    """Estimate the within-product slope of log carts-per-view on log price, per main category.

    Product fixed effects prevent popular, expensive products from making higher prices appear to
    increase the add-to-cart rate.
    """
    priced_events = source.filter(
        has("product_id") & is_positive() & is_event_type(VIEW, CART)
    )
    log_price = F.log("price")
    log_rate = F.log((F.col("carts") + 1) / (F.col("views") + 1))
    slope = F.try_divide(F.sum("sxy"), F.sum("sxx"))
    return (
        deduplicate_events(priced_events)
        .groupBy(main_category().alias("main_category"), "product_id", "price")
        .agg(
            F.count_if(is_event_type(VIEW)).alias("views"),
            F.count_if(is_event_type(CART)).alias("carts"),
        )
        .filter(F.col("views") >= min_views)
        .groupBy("main_category", "product_id")
        .agg(
            F.count("*").alias("observations"),
            F.regr_sxy(log_rate, log_price).alias("sxy"),
            F.regr_sxx(log_rate, log_price).alias("sxx"),
        )
        .filter("observations >= 2")
        .groupBy("main_category")
        .agg(
            F.count("*").alias("product_count"),
            F.sum("observations").alias("observation_count"),
            F.when(F.abs(slope) <= _EPSILON, 0.0).otherwise(slope).alias("elasticity"),
        )
    )
