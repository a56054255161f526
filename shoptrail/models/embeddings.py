"""Learns product embeddings such that products browsed together have similar vectors.

Each vector is initialised pseudo-randomly and updated towards the other products in its sessions.
This is a random projection of the product-to-product random walk (Chen et al., 2019). It uses one
mean vector per session, so it needs neither product pairs nor a model held in a single process.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.datasets.extract import deduplicate_events
from shoptrail.functions.actions import SESSION_KEY, has, in_session
from shoptrail.models.categories import get_known_categories
from shoptrail.operators.skew import compute_min_tasks, when_hot_key, salted_join
from shoptrail.session import materialize
from shoptrail.warehouse.clustering import deduplicate_by_time

DIMENSIONS = 32
MIN_SESSIONS = 20
NUM_ITERATIONS = 2
MEMBERS_PER_TASK = 2_000_000

# Fraction of a product's own contribution subtracted from the session mean. The remainder keeps a
# product that never co-occurs with another from collapsing to the zero vector.
SELF_CONTRIBUTION_DISCOUNT = 0.9

_DIMENSION_COLUMNS = [f"x{dim}" for dim in range(DIMENSIONS)]


def _per_dimension(template: str) -> list[Column]:
    return [F.expr(template.format(x=dim)) for dim in _DIMENSION_COLUMNS]


def _normalise_vectors(vectors: DataFrame) -> DataFrame:
    norm = F.sqrt(F.expr(" + ".join(f"{dim} * {dim}" for dim in _DIMENSION_COLUMNS)))
    normalised_cols = _per_dimension("{x} / length AS {x}")
    return vectors.withColumn("length", norm).select("product_id", *normalised_cols)


def _sum_session_vectors(member_vectors: DataFrame) -> DataFrame:
    """Sum the product vectors in each session, given one row per session and product."""
    # Averages would double the aggregation's state and run several times slower.
    return member_vectors.groupBy("session").agg(
        (1 / F.count("*")).alias("share"), *_per_dimension("sum({x}) AS {x}")
    )


def _propagate_embeddings(vectors: DataFrame, session_sums: DataFrame) -> DataFrame:
    """Run one propagation step. ``session_sums`` repeats a session's sums for each of its products."""
    self_weight = (F.sum("share") * SELF_CONTRIBUTION_DISCOUNT).alias("own_part")
    product_sums = session_sums.groupBy("product_id").agg(
        self_weight, *_per_dimension("sum({x} * share) AS pull_{x}")
    )
    updated_cols = _per_dimension("pull_{x} - own_part * {x} AS {x}")
    return materialize(
        _normalise_vectors(
            product_sums.join(vectors, "product_id").select("product_id", *updated_cols)
        )
    )


def _train_embeddings(products: DataFrame, members: DataFrame) -> DataFrame:
    """Run all iterations, partitioning by session so that session sums need no extra shuffle.

    Only hot sessions span multiple partitions. They are few, so their sums are broadcast.
    """
    is_hot = when_hot_key(F.lit(True), members, ["session"]).isNotNull()
    num_partitions = compute_min_tasks(members, MEMBERS_PER_TASK)
    hot_df = members.filter(is_hot)
    regular_df = members.filter(~is_hot).repartition(num_partitions, "session")
    initial_cols = _per_dimension("xxhash64('{x}', product_id) / pow(2, 63) AS {x}")
    vectors = products.select("product_id", *initial_cols)
    regular_vectors, hot_vectors = (
        df.select("session", *initial_cols) for df in (regular_df, hot_df)
    )
    for iteration in range(NUM_ITERATIONS):
        if iteration:
            regular_vectors = salted_join(
                regular_df, vectors, ["product_id"], count_in=members
            )
            regular_vectors = regular_vectors.repartition(num_partitions, "session")
            hot_vectors = salted_join(hot_df, vectors, ["product_id"])
        regular_sums = regular_df.join(
            _sum_session_vectors(regular_vectors).hint("merge"), "session"
        )
        hot_sums = hot_df.join(
            F.broadcast(_sum_session_vectors(hot_vectors)), "session"
        )
        vectors = _propagate_embeddings(vectors, regular_sums.union(hot_sums))
    return vectors


def embed_products(source: DataFrame, min_sessions: int = MIN_SESSIONS) -> DataFrame:
    """Return a unit-length ``embedding`` for each product in at least ``min_sessions`` sessions.

    Training uses co-occurrence only. ``known_category`` is included for evaluation.
    """
    events = source.filter(has("event_time", "product_id"))
    session_products = (
        events.filter(in_session()).select(*SESSION_KEY, "product_id").distinct()
    )
    session_products = materialize(
        session_products.select(F.xxhash64(*SESSION_KEY).alias("session"), "product_id")
    )
    products = materialize(
        session_products.groupBy("product_id")
        .agg(F.count("*").alias("session_count"))
        .filter(F.col("session_count") >= min_sessions)
    )
    members = materialize(
        salted_join(session_products, products, ["product_id"], "left_semi")
    )
    return (
        products.join(_train_embeddings(products, members), "product_id")
        .join(
            get_known_categories(deduplicate_events(events, deduplicate_by_time)),
            "product_id",
        )
        .select(
            "product_id",
            "session_count",
            "known_category",
            F.array(*_DIMENSION_COLUMNS).alias("embedding"),
        )
    )
