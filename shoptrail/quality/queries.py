"""Query entry points that run data quality checks against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.quality.catalog import find_conflicting_attributes, find_mispriced_events
from shoptrail.quality.gaps import forward_fill_attributes
from shoptrail.quality.gate import QualityGate
from shoptrail.quality.lateness import lateness_by_day
from shoptrail.quality.profile import profile_columns
from shoptrail.quality.traffic import find_double_fires, find_burst_users
from shoptrail.session import scratch_path
from shoptrail.sources.parquet import read_feed, read_history


def error_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing values in historical events by day and column."""
    return profile_columns(read_history(spark, data_dir))


def batch_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish or quarantine each day of historical events and return the verdicts."""
    gate = QualityGate(spark, scratch_path(spark, "gate"))
    gate.run(read_history(spark, data_dir))
    return gate.verdicts.read()


def error_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return historical events with missing product attributes, forward-filled where possible."""
    return forward_fill_attributes(read_history(spark, data_dir))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily arrival delay metrics for the feed."""
    return lateness_by_day(read_feed(spark, data_dir))


def double_fired_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return historical events that a tracker fired again within two seconds."""
    return find_double_fires(read_history(spark, data_dir))


def bot_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return users with at least 20 historical events in any one-minute window."""
    return find_burst_users(read_history(spark, data_dir))


def catalog_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products with more than one brand or category code across historical events."""
    return find_conflicting_attributes(read_history(spark, data_dir))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return historical events whose price is negative or far from the product's median."""
    return find_mispriced_events(read_history(spark, data_dir))
