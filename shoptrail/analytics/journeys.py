"""Customer journey reports: sessions, conversion funnel, cart abandonment and purchase lag."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.datasets.extract import deduplicate_events, clean_source_rows
from shoptrail.functions.actions import (
    CART,
    USER_PRODUCT_KEY,
    SESSION_PRODUCT_KEY,
    PURCHASE,
    REMOVAL,
    SESSION_KEY,
    VIEW,
    has,
    in_session,
    is_sale,
    is_event_type,
    event_time_if_type,
)
from shoptrail.functions.categories import main_category
from shoptrail.functions.prices import is_finite, normalise_zero
from shoptrail.functions.times import elapsed_seconds
from shoptrail.operators.ordered import (
    RunningAggregate,
    time_band,
    with_next_match,
    with_running_aggregates,
)
from shoptrail.operators.skew import when_hot_key, salted_join
from shoptrail.session import materialize

WEEK = timedelta(days=7)

_COUNTED_TYPES = {
    "views": VIEW,
    "carts": CART,
    "removals": REMOVAL,
    "purchases": PURCHASE,
}


def _distinct_purchases(source: DataFrame) -> DataFrame:
    """Return the distinct user, product and ``purchased_at`` combinations of purchase events."""
    purchases = source.filter(
        is_event_type(PURCHASE) & has("event_time", *USER_PRODUCT_KEY)
    )
    return materialize(
        purchases.selectExpr(*USER_PRODUCT_KEY, "event_time AS purchased_at").distinct()
    )


def summarise_sessions(source: DataFrame) -> DataFrame:
    """Return one row per session with its time range, event counts, first product and revenue."""
    per_product = (
        deduplicate_events(source.filter(in_session()))
        .groupBy(*SESSION_PRODUCT_KEY)
        .agg(
            F.min("event_time").alias("first_time"),
            F.max("event_time").alias("last_time"),
            F.count("*").alias("event_count"),
            *[
                F.count_if(is_event_type(event_type)).alias(name)
                for name, event_type in _COUNTED_TYPES.items()
            ],
            F.sum(F.when(is_sale(), F.col("price")).otherwise(0.0)).alias("revenue"),
        )
    )
    earliest = F.min(F.when(has("product_id"), F.struct("first_time", "product_id")))
    return per_product.groupBy(*SESSION_KEY).agg(
        F.min("first_time").alias("started_at"),
        F.max("last_time").alias("ended_at"),
        *[F.sum(name).alias(name) for name in ("event_count", *_COUNTED_TYPES)],
        F.count("product_id").alias("product_count"),
        earliest["product_id"].alias("first_product"),
        F.sum("revenue").alias("revenue"),
    )


def compute_funnel(source: DataFrame) -> DataFrame:
    """Count session-product pairs at each ordered step (view, cart, purchase) per main category."""
    events = clean_source_rows(source.filter(in_session() & has("product_id")))
    view = F.struct("event_time", main_category().alias("main_category"))
    journeys = materialize(
        events.filter(is_event_type(VIEW, CART, PURCHASE))
        .groupBy(*SESSION_PRODUCT_KEY)
        .agg(
            F.min(F.when(is_event_type(VIEW), view)).alias("first_view"),
            F.max(event_time_if_type(CART)).alias("last_cart"),
            F.max(event_time_if_type(PURCHASE)).alias("last_purchase"),
        )
        .filter(has("first_view"))
        .withColumn("main_category", F.col("first_view.main_category"))
    )
    view_cart_counts = journeys.groupBy("main_category").agg(
        F.count("*").alias("viewed"),
        F.count_if(F.expr("last_cart >= first_view.event_time")).alias("carted"),
    )
    carts = events.filter(is_event_type(CART)).select(
        *SESSION_PRODUCT_KEY, "event_time"
    )
    purchase_journeys = journeys.filter(has("last_cart", "last_purchase"))
    purchase_counts = (
        salted_join(
            carts.distinct(), purchase_journeys, SESSION_PRODUCT_KEY, count_in=carts
        )
        .filter("event_time BETWEEN first_view.event_time AND last_purchase")
        .groupBy("main_category")
        .agg(F.count_distinct(*SESSION_PRODUCT_KEY).alias("purchased"))
    )
    return (
        view_cart_counts.join(purchase_counts, "main_category", "left")
        .fillna(0, "purchased")
        .withColumn("conversion", F.col("purchased") / F.col("viewed"))
    )


def find_abandoned_carts(
    source: DataFrame, recovery_window: timedelta = WEEK
) -> DataFrame:
    """Find abandoned cart items and when, if at all, they were bought in ``recovery_window``."""
    cart = F.struct("event_time", F.when(is_finite(), normalise_zero()).alias("price"))
    abandoned = materialize(
        source.filter(in_session() & has("event_time", "product_id"))
        .filter(is_event_type(CART, PURCHASE, REMOVAL))
        .groupBy(*SESSION_PRODUCT_KEY)
        .agg(
            F.max(F.when(is_event_type(CART), cart)).alias("cart"),
            F.max(event_time_if_type(PURCHASE, REMOVAL)).alias("emptied_at"),
        )
        .filter(
            "cart IS NOT NULL AND (emptied_at IS NULL OR emptied_at < cart.event_time)"
        )
        .select(
            *SESSION_PRODUCT_KEY,
            F.col("cart.event_time").alias("carted_at"),
            "cart.price",
        )
    )
    recoveries = _distinct_purchases(source).withColumnRenamed(
        "purchased_at", "recovered_at"
    )
    return with_next_match(
        abandoned,
        recoveries,
        USER_PRODUCT_KEY,
        "carted_at",
        "recovered_at",
        recovery_window,
    )


def views_before_purchases(source: DataFrame, lookback: timedelta = WEEK) -> DataFrame:
    """For each purchase, summarise the user's views of the product in the lookback window.

    Each purchase adds two boundary rows to the view timeline, at the start and end of its window.
    The difference between their running counts is the view count, which avoids a range join. On
    tied timestamps, ``side`` sorts the window start before the views and the window end after.
    """
    purchases = _distinct_purchases(source)
    raw_views = source.filter(is_event_type(VIEW) & has(*USER_PRODUCT_KEY))
    purchase_keys = purchases.select(*USER_PRODUCT_KEY).distinct()
    views = (
        salted_join(
            deduplicate_events(raw_views),
            purchase_keys,
            USER_PRODUCT_KEY,
            "left_semi",
            count_in=raw_views,
        )
        .groupBy(*USER_PRODUCT_KEY, F.col("event_time").alias("viewed_at"))
        .agg(F.count("*").alias("views"))
    )
    window_end = F.col("purchased_at")
    boundaries = F.stack(
        F.lit(2), window_end - F.lit(lookback), F.lit(-1), window_end, F.lit(1)
    )
    timeline = purchases.select("*", boundaries.alias("time", "side")).unionByName(
        materialize(views).withColumns({"time": F.col("viewed_at"), "side": F.lit(0)}),
        allowMissingColumns=True,
    )
    side = F.col("side")
    has_views = F.col("view_count") > 0
    return (
        with_running_aggregates(
            timeline,
            USER_PRODUCT_KEY,
            ["time", "side"],
            when_hot_key(time_band("time"), timeline, USER_PRODUCT_KEY),
            views_so_far=RunningAggregate(F.sum, "views"),
            view_before=RunningAggregate(F.max, "viewed_at"),
            view_after=RunningAggregate(F.min, "viewed_at", ahead=True),
        )
        .filter(side != 0)
        .groupBy(*USER_PRODUCT_KEY, "purchased_at")
        .agg(
            F.sum(side * F.coalesce("views_so_far", F.lit(0))).alias("view_count"),
            F.max(F.when(side < 0, F.col("view_after"))).alias("first_view_at"),
            F.max(F.when(side > 0, F.col("view_before"))).alias("last_view_at"),
        )
        .withColumns(
            {
                name: F.when(has_views, F.col(name))
                for name in ("first_view_at", "last_view_at")
            }
        )
        .withColumn(
            "lag_seconds",
            elapsed_seconds(F.col("first_view_at"), window_end).cast("bigint"),
        )
    )
