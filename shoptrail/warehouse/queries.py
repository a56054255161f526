"""Warehouse maintenance and audit queries over a data directory.

The data directory is never written to. Queries that modify a table use a copy in scratch space.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.datasets.extract import clean_source_rows
from shoptrail.datasets.transforms import build_core_rows
from shoptrail.dates import RUN_DATE
from shoptrail.functions.times import DAY, day_of
from shoptrail.plans.backfill import run_backfill
from shoptrail.sandbox import (
    create_empty_warehouse,
    create_seeded_warehouse,
    stop_after,
    create_streamed_table,
)
from shoptrail.session import scratch_path
from shoptrail.sources.parquet import read_core, read_history, read_listing, read_live
from shoptrail.warehouse.audits import (
    reconcile,
    rows_lost_by_backfill,
    sales_lost_by_merge,
)
from shoptrail.warehouse.compaction import compact_closed_days
from shoptrail.warehouse.erasure import (
    TABLES_WITH_USERS,
    find_dormant_users,
    erase_users,
)
from shoptrail.warehouse.repair import deduplicate_table
from shoptrail.warehouse.retention import (
    is_expired,
    is_staged_history,
    sweep,
    usage_by_retention_status,
)


def publish_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the live events into the core table twice to simulate a retry, and return the table."""
    warehouse = create_seeded_warehouse(spark, data_dir)
    batch = build_core_rows(clean_source_rows(read_live(spark, data_dir)))
    warehouse.merge_batch("core_data", batch)
    warehouse.merge_batch("core_data", batch)
    return warehouse.core.read()


def warehouse_dedup_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the core table and return each row with its count of removed duplicates."""
    return deduplicate_table(create_seeded_warehouse(spark, data_dir).core)


def day_compaction(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Compact the feed's hourly files, interrupting once; return rows with daily file counts."""
    table = create_streamed_table(spark, data_dir)

    def count_files_per_partition() -> Column:
        pairs = [(str(day), stats.files) for day, stats in table.day_files().items()]
        counts = F.create_map(*[F.lit(value) for pair in pairs for value in pair])
        day = F.coalesce(day_of().cast("string"), F.lit(str(None)))
        return counts.cast("map<string, bigint>")[day]

    files_before = count_files_per_partition()
    with stop_after("wrote") as interrupt:
        compact_closed_days(table, run_date, rows_per_file=100_000, progress=interrupt)
    compact_closed_days(table, run_date, rows_per_file=100_000)
    closed = F.coalesce(day_of() < run_date, F.lit(False))
    return table.read().withColumns(
        {
            "closed": closed,
            "files_before": files_before,
            "files_after": count_files_per_partition(),
        }
    )


def user_erasure(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Build a warehouse, erase users inactive for 60 days, and return the remaining rows."""
    warehouse = create_empty_warehouse(spark)
    history = read_history(spark, data_dir)
    run_backfill(history, warehouse, date.max)
    erase_users(warehouse, find_dormant_users(history, since=run_date - 60 * DAY))
    return warehouse.read_all(TABLES_WITH_USERS)


def batch_retention(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Flag the staged objects that expire under 0-day and 30-day retention."""
    manifest = sweep(
        read_listing(spark, data_dir), run_date, 0, scratch_path(spark, "retention")
    )
    return manifest.select(
        "object_name",
        "size_bytes",
        "batch_date",
        "age_days",
        (manifest["status"] == "expired").alias("expired_0"),
        is_expired(30).alias("expired_30"),
    )


def backfill_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged objects that can be deleted once a backfill is published."""
    return read_listing(spark, data_dir).filter(is_staged_history())


def staging_usage(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE, days_old: int = 0
) -> DataFrame:
    """Summarize staging storage usage, including orphaned objects that no cleanup removes."""
    return usage_by_retention_status(read_listing(spark, data_dir), run_date, days_old)


def source_warehouse_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the live source with the core table by day."""
    return reconcile(read_live(spark, data_dir), read_core(spark, data_dir))


def refresh_loss_preview(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the core rows that a backfill on ``run_date`` would drop."""
    history = read_history(spark, data_dir)
    live = read_live(spark, data_dir)
    return rows_lost_by_backfill(read_core(spark, data_dir), history, live, run_date)


def revenue_merge_undercount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily undercount of live sales caused by merging into the revenue table."""
    return sales_lost_by_merge(read_live(spark, data_dir))
