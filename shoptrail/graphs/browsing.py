"""Random-walk models of user navigation between product pages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.datasets.extract import clean_source_rows
from shoptrail.functions.actions import (
    PURCHASE,
    SESSION_KEY,
    VIEW,
    has,
    in_session,
    is_event_type,
)
from shoptrail.functions.text import quote_identifier
from shoptrail.operators.ordered import time_band, with_next
from shoptrail.operators.propagation import propagate_until_converged
from shoptrail.operators.skew import when_hot_key, salted_join
from shoptrail.session import materialize

_PATH_ORDER = ["event_time", "product_id"]


def _view_rows(source_df: DataFrame) -> DataFrame:
    return source_df.filter(is_event_type(VIEW) & in_session() & has("product_id"))


def _with_next_product(
    steps: DataFrame, views: DataFrame, *tiebreakers: str, **lead_columns: str
) -> DataFrame:
    band = when_hot_key(time_band(), views, SESSION_KEY)
    order = [*_PATH_ORDER, *tiebreakers]
    return with_next(
        steps, SESSION_KEY, order, band, next_product="product_id", **lead_columns
    )


def compute_pagerank(source_df: DataFrame, damping: float = 0.85) -> DataFrame:
    """Compute each viewed product's weighted PageRank over transitions between distinct products.

    Teleportation and transitions from dangling nodes are uniform across products. They only scale
    the scores, so they are omitted from the iteration and accounted for by the final normalisation.
    """
    views = _view_rows(source_df)
    # Duplicate views only add self-loops, so no deduplication is needed.
    steps = views.filter(has("event_time")).select(*SESSION_KEY, *_PATH_ORDER)
    transitions = materialize(
        _with_next_product(steps, views).groupBy("product_id", "next_product").count()
    )
    links = transitions.filter("product_id <> next_product").toDF(
        "source", "target", "moves"
    )
    out_weights = links.groupBy("source").agg(F.sum("moves").alias("departures"))
    weight = (F.col("moves") / F.col("departures") * damping).alias("weight")
    edges = salted_join(links, out_weights, ["source"]).select(
        "source", "target", weight
    )
    nodes = transitions.selectExpr("product_id AS node", "1 AS base").distinct()
    ranks = propagate_until_converged(nodes, materialize(edges))
    in_weights = links.groupBy(F.col("target").alias("node")).agg(
        F.sum("moves").alias("in_weight")
    )
    return ranks.join(in_weights, "node", "left").select(
        F.col("node").alias("product_id"),
        F.coalesce("in_weight", F.lit(0)).alias("in_weight"),
        (F.col("value") / ranks.select(F.sum("value")).scalar()).alias("score"),
    )


def compute_purchase_probabilities(source_df: DataFrame) -> DataFrame:
    """Compute the probability that a random walk from each product page ends in a purchase.

    The walk follows observed transitions. A session's path ends at its first purchase or on exit.
    Self-loops only delay the outcome, so they count towards ``move_count`` but not the walk.
    """
    views = _view_rows(source_df)
    first_purchases = materialize(
        source_df.filter(is_event_type(PURCHASE) & in_session() & has("event_time"))
        .groupBy(*SESSION_KEY)
        .agg(F.min("event_time").alias("bought_at"))
    )
    # Sorting by all columns makes duplicate views adjacent, and only the last one is counted.
    detail_columns = [
        quote_identifier(name)
        for name in views.drop(*SESSION_KEY, *_PATH_ORDER, "event_type").columns
    ]
    steps = clean_source_rows(views).select(
        *SESSION_KEY, *_PATH_ORDER, F.struct(*detail_columns).alias("details")
    )
    is_duplicate = "product_id <=> next_product AND event_time <=> next_time AND details <=> next_details"
    paths = salted_join(
        steps, first_purchases, SESSION_KEY, "left", count_in=views
    ).filter("bought_at IS NULL OR event_time <= bought_at")
    transitions = materialize(
        _with_next_product(
            paths, views, "details", next_time="event_time", next_details="details"
        )
        .groupBy(
            F.col("product_id").alias("source"), F.col("next_product").alias("target")
        )
        .agg(
            F.count_if(~F.expr(is_duplicate)).alias("views"),
            F.count("*").alias("moves"),
            F.count_if(F.expr("next_product IS NULL AND bought_at IS NOT NULL")).alias(
                "buys"
            ),
        )
    )
    pages = materialize(
        transitions.groupBy("source").agg(
            F.sum("views").alias("move_count"),
            F.sum("buys").alias("buys"),
            F.sum(F.expr("if(source <=> target, 0, moves)")).alias("departures"),
        )
    )
    # A page's purchase probability depends on its successors, so propagate along reversed edges.
    edges = salted_join(
        transitions.filter("source <> target"), pages.drop("buys"), ["source"]
    ).selectExpr("target AS source", "source AS target", "moves / departures AS weight")
    nodes = pages.selectExpr("source AS node", "buys / departures AS base")
    probabilities = propagate_until_converged(nodes, materialize(edges))
    return pages.join(probabilities, F.col("source") == F.col("node")).selectExpr(
        "source AS product_id",
        "move_count",
        "least(greatest(value, 0), 1) AS buy_chance",
    )
