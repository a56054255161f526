"""Recommends products that a user has not yet interacted with.

A user's next product is modelled as a mixture of global popularity and popularity weighted by
category affinity. The order within a category is therefore the same for all users, so the best
candidates are near the top of a few popularity rankings (identified by ``chart``), and the exact
top N can be found without scoring every user-product pair.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.datasets.extract import before_day, clean_source_rows
from shoptrail.functions.actions import has
from shoptrail.models.categories import get_known_categories
from shoptrail.operators.ordered import top_per_key, with_positions
from shoptrail.operators.skew import salted_join
from shoptrail.session import materialize

CATEGORY_AFFINITY_WEIGHT = 0.4
# Additive smoothing: a user's affinity gets half weight once they have seen this many products.
AFFINITY_SMOOTHING = 5

# Category names never contain a dot, so these two sentinel values cannot collide with one.
_ALL_PRODUCTS = ".all"
_UNCATEGORISED = ".none"
_POSITIONS_PER_ROW = 1_000


def _compute_category_affinities(
    interactions: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute the seen-product count (``met``) and score multiplier (``lift``) per user and ranking.

    The global ranking covers the categories that the user has never interacted with.
    """
    total = products.select(F.sum("users")).scalar()
    category_totals = products.groupBy("chart").agg(F.sum("users").alias("chart_users"))
    per_category = materialize(
        salted_join(
            interactions, products.select("product_id", "chart"), ["product_id"]
        )
        .groupBy("user_id", "chart")
        .agg(F.count("*").alias("met"))
        .withColumn("met_overall", F.sum("met").over(Window.partitionBy("user_id")))
    )
    overall = per_category.withColumns(
        {"chart": F.lit(_ALL_PRODUCTS), "met": F.col("met_overall")}
    )
    normalised_count = F.coalesce(
        F.col("met") / (F.col("chart_users") / total), F.lit(0)
    )
    affinity = (normalised_count + AFFINITY_SMOOTHING) / (
        F.col("met_overall") + AFFINITY_SMOOTHING
    )
    lift = (1 - CATEGORY_AFFINITY_WEIGHT + CATEGORY_AFFINITY_WEIGHT * affinity) / total
    return (
        salted_join(per_category, category_totals, ["chart"])
        .unionByName(overall.distinct(), allowMissingColumns=True)
        .select("user_id", "chart", "met", lift.alias("lift"))
    )


def _generate_candidate_positions(affinities: DataFrame, top_n: int) -> DataFrame:
    """Generate enough positions per user and ranking to cover the first ``top_n`` unseen products.

    A crawler has seen most of the catalogue, so positions are repartitioned in blocks to avoid skew.
    """
    max_position = F.col("met") + top_n
    block_start = F.col("first")
    block_starts = F.sequence(F.lit(1), max_position, F.lit(_POSITIONS_PER_ROW))
    block = F.sequence(
        block_start, F.least(block_start + _POSITIONS_PER_ROW - 1, max_position)
    )
    return (
        affinities.withColumn("first", F.explode(block_starts))
        .repartition("user_id", "first")
        .select("user_id", "chart", "lift", F.explode(block).alias("position"))
    )


def recommend(source: DataFrame, cutoff: date, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` highest-scoring unseen products for each user active before the cutoff."""
    events = clean_source_rows(
        source.filter(before_day(cutoff) & has("user_id", "product_id"))
    )
    interactions = materialize(events.select("user_id", "product_id").distinct())
    category = F.coalesce("known_category", F.lit(_UNCATEGORISED)).alias("chart")
    products = materialize(
        interactions.groupBy("product_id")
        .agg(F.count("*").alias("users"))
        .join(get_known_categories(events).select("product_id", category), "product_id")
    )
    ranking_entries = products.withColumns(
        {
            "chart": F.explode(F.array("chart", F.lit(_ALL_PRODUCTS))),
            "descending": -F.col("users"),
        }
    )
    rankings = with_positions(ranking_entries, ["chart"], ["descending", "product_id"])
    positions = _generate_candidate_positions(
        materialize(_compute_category_affinities(interactions, products)), top_n
    )
    candidates = salted_join(positions, rankings, ["chart", "position"]).selectExpr(
        "user_id", "product_id", "users * lift AS score"
    )
    unseen_candidates = (
        candidates.unionByName(interactions, allowMissingColumns=True)
        .groupBy("user_id", "product_id")
        .agg(F.max("score").alias("score"), F.bool_and(has("score")).alias("is_unmet"))
        .filter("is_unmet")
    )
    recommendations = top_per_key(
        unseen_candidates, ["user_id"], [F.desc("score"), "product_id"], top_n
    )
    return recommendations.select("user_id", "position", "product_id", "score")
