"""Query entry points that run the graph analyses on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.graphs.browsing import compute_pagerank, compute_purchase_probabilities
from shoptrail.graphs.identity import cluster_accounts
from shoptrail.sources.parquet import read_history, read_history_and_live


def identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts by shared sessions across historical and live events."""
    return cluster_accounts(read_history_and_live(spark, data_dir))


def product_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's PageRank centrality in the browsing graph."""
    return compute_pagerank(read_history(spark, data_dir))


def path_purchase_chance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the probability that a browsing path from each product ends in a purchase."""
    return compute_purchase_probabilities(read_history(spark, data_dir))
