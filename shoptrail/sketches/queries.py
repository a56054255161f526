"""Query entry points that run approximate aggregations against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.session import scratch_path
from shoptrail.sketches.distributions import heavy_hitters, price_quantiles
from shoptrail.sketches.reach import UserReach
from shoptrail.sources.parquet import read_history, read_history_and_live


def approx_distinct_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, weekly and overall distinct users per category from historical events."""
    reach = UserReach(spark, scratch_path(spark, "user-sketches"))
    reach.add(read_history(spark, data_dir), "history")
    return reach.estimates()


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price quantiles per main category from historical events."""
    return price_quantiles(read_history(spark, data_dir))


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products and users that account for at least 0.5% of historical and live rows."""
    return heavy_hitters(read_history_and_live(spark, data_dir))
