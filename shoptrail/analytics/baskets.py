"""Market basket analysis of products purchased or viewed in the same session."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.actions import (
    PURCHASE,
    SESSION_KEY,
    VIEW,
    has,
    in_session,
    is_event_type,
)
from shoptrail.operators.cooccurrence import CooccurrenceIndex
from shoptrail.session import materialize


def _session_products(source: DataFrame, event_type: str) -> DataFrame:
    """Return the distinct session (``group``) and product (``item``) pairs for an event type."""
    events = source.filter(
        is_event_type(event_type) & in_session() & has("event_time", "product_id")
    )
    session_key = F.concat_ws(":", *SESSION_KEY).alias("group")
    return materialize(
        events.select(session_key, F.col("product_id").alias("item")).distinct()
    )


def best_partners(source: DataFrame, count: int = 5, min_baskets: int = 2) -> DataFrame:
    """Return the top co-purchased products for each product, with confidence and lift."""
    baskets = _session_products(source, PURCHASE)
    top_pairs = CooccurrenceIndex(baskets, min_baskets).best_partners(
        count, min_baskets
    )
    total_baskets = baskets.select(F.count_distinct("group")).scalar()
    confidence = F.col("shared") / F.col("support")
    return top_pairs.select(
        F.col("item").alias("product_id"),
        "position",
        F.col("other_item").alias("other_product_id"),
        F.col("shared").alias("basket_count"),
        confidence.alias("confidence"),
        (confidence / (F.col("other_support") / total_baskets)).alias("lift"),
    )


def find_frequent_itemsets(
    source: DataFrame, min_baskets: int = 3, support_divisor: int = 100_000
) -> DataFrame:
    """Find itemsets in at least ``min_baskets`` baskets and ``1 / support_divisor`` of the total."""
    baskets = _session_products(source, PURCHASE)
    min_support = max(
        min_baskets,
        math.ceil(baskets.select("group").distinct().count() / support_divisor),
    )
    product_ids = F.array_join(F.sort_array("items").cast("array<string>"), ",")
    return (
        CooccurrenceIndex(baskets, min_support)
        .frequent_sets(min_support)
        .select(
            product_ids.alias("product_ids"),
            F.size("items").alias("set_size"),
            F.col("shared").alias("basket_count"),
        )
    )


def find_similar_products(
    source: DataFrame, min_similarity_pct: int = 50, min_sessions: int = 5
) -> DataFrame:
    """Find product pairs whose sets of viewing sessions meet a Jaccard similarity threshold.

    With locality-sensitive hashing, one crawler session could put all products in one bucket.
    Counting co-occurrences avoids that skew and finds every pair with its exact similarity.
    """

    def min_overlap(support: Column, other_support: Column) -> Column:
        return F.ceil(
            (support + other_support) * min_similarity_pct / (100 + min_similarity_pct)
        )

    pairs = CooccurrenceIndex(_session_products(source, VIEW), min_sessions).pairs(
        min_overlap
    )
    return pairs.select(
        F.least("item", "other_item").alias("product_a"),
        F.greatest("item", "other_item").alias("product_b"),
        F.expr("shared / (support + other_support - shared)").alias("similarity"),
    )
