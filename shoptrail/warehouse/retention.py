"""Applies retention rules to an object store inventory to find deletable staged objects."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.datasets.transforms import EVENT_TRANSFORMS
from shoptrail.functions.faults import any_of
from shoptrail.functions.times import extract_date_from_name
from shoptrail.warehouse.staging import EXTRACT, HISTORY_PREFIX


def with_batch_age(listing: DataFrame, run_date: date) -> DataFrame:
    """Add ``batch_date``, parsed from ``object_name``, and ``age_days``; both null if undated."""
    dated = listing.withColumn("batch_date", extract_date_from_name("object_name"))
    return dated.withColumn("age_days", F.datediff(F.lit(run_date), "batch_date"))


def is_expired(retention_days: int) -> Column:
    """Match objects that are at least ``retention_days`` old. Undated objects never expire."""
    return F.coalesce(F.col("age_days") >= retention_days, F.lit(False))


def sweep(
    listing: DataFrame, run_date: date, retention_days: int, path: str
) -> DataFrame:
    """Write the listing to ``path/status=kept`` and ``path/status=expired``, and return it.

    The expired partition is a manifest for the store's bulk deletion. No objects are deleted here.
    """
    status = F.when(is_expired(retention_days), "expired").otherwise("kept")
    classified = with_batch_age(listing, run_date).withColumn("status", status)
    writer = classified.write.option("partitionOverwriteMode", "static").partitionBy(
        "status"
    )
    writer.parquet(path, "overwrite")
    return listing.sparkSession.read.schema(classified.schema).parquet(path)


def is_staged_history() -> Column:
    """Match objects whose name has the prefix of a CSV dataset staged by a backfill.

    Object stores delete by prefix, so this also matches names such as ``h_core_data.csv.bak``.
    """
    prefixes = [f"{HISTORY_PREFIX}{name}.csv" for name in (EXTRACT, *EVENT_TRANSFORMS)]
    return any_of([F.col("object_name").startswith(prefix) for prefix in prefixes])


def usage_by_retention_status(
    listing: DataFrame, run_date: date, retention_days: int
) -> DataFrame:
    """Aggregate object count and bytes by dataset and retention status (the ``fate`` column).

    The status is ``expired``, ``expires_later``, ``after_backfill`` (removed by backfill cleanup),
    or ``orphaned`` if no cleanup applies. A dataset is a top-level folder with its digits masked.
    """
    dataset = F.regexp_replace(F.substring_index("object_name", "/", 1), "[0-9]+", "#")
    retention_status = (
        F.when(is_expired(retention_days), "expired")
        .when(F.col("batch_date").isNotNull(), "expires_later")
        .when(is_staged_history(), "after_backfill")
        .otherwise("orphaned")
    )
    return (
        with_batch_age(listing, run_date)
        .groupBy(dataset.alias("dataset"), retention_status.alias("fate"))
        .agg(
            F.count("*").alias("object_count"),
            F.sum("size_bytes").alias("total_bytes"),
            F.min("last_modified").alias("oldest_change"),
        )
    )
