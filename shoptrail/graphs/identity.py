"""Cluster accounts linked by shared browser sessions, directly or transitively."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.actions import SESSION_KEY, has, in_session
from shoptrail.operators.components import find_connected_components
from shoptrail.operators.skew import salted_join
from shoptrail.session import materialize


def cluster_accounts(source_df: DataFrame) -> DataFrame:
    """Return each user's cluster ID (its minimum user ID) and cluster size (1 if unlinked).

    Users are linked only to the minimum user ID in their session, which yields the same connected
    components as linking every pair.
    """
    user_sessions = materialize(
        source_df.filter(has("user_id")).select(*SESSION_KEY).distinct()
    )
    valid_sessions = user_sessions.filter(in_session())
    shared_sessions = (
        valid_sessions.groupBy("user_session")
        .agg(F.min("user_id").alias("least_user"), F.count("*").alias("users"))
        .filter("users > 1")
    )
    edges = salted_join(valid_sessions, shared_sessions, ["user_session"])
    components = find_connected_components(edges.select("user_id", "least_user")).toDF(
        "user_id", "cluster_id"
    )
    members = materialize(
        components.union(user_sessions.select("user_id", "user_id"))
        .groupBy("user_id")
        .agg(F.min("cluster_id").alias("cluster_id"))
    )
    sizes = members.groupBy("cluster_id").agg(F.count("*").alias("cluster_size"))
    return salted_join(members, sizes, ["cluster_id"]).select(
        *members.columns, "cluster_size"
    )
