"""End-to-end load and recovery scenarios, run from a data directory into a scratch warehouse."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType

from shoptrail.datasets.transforms import EVENT_TRANSFORMS
from shoptrail.dates import RUN_DATE
from shoptrail.functions.times import DAY, day_of
from shoptrail.operators.rows import literal_rows, count_rows_by_side
from shoptrail.plans.arrivals import ArrivalTimeLoader
from shoptrail.plans.backfill import run_backfill, run_staged_backfill
from shoptrail.plans.corrections import load_missed_days, restate_days
from shoptrail.plans.csv_load import import_csv_warehouse, load_staged_csv
from shoptrail.plans.daily import load_events, run_daily_load
from shoptrail.plans.product_dimension import ProductDimension
from shoptrail.plans.revenue_summary import RevenueSummary
from shoptrail.plans.weekly_extract import WeeklyExtract
from shoptrail.sandbox import (
    create_empty_warehouse,
    create_seeded_warehouse,
    restore_staged_csv,
    stop_after,
)
from shoptrail.schemas import schema_of
from shoptrail.session import materialize, scratch_path
from shoptrail.sources.csv_archive import restore_files
from shoptrail.sources.parquet import (
    read_feed,
    read_history,
    read_live,
    read_warehouse_lines,
)
from shoptrail.warehouse.store import Warehouse, union_datasets

_RESTART_REPORT_SCHEMA = schema_of(
    dataset=StringType(),
    rows_before=LongType(),
    rows_at_stop=LongType(),
    rows_after=LongType(),
)


def backfill(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Build a warehouse from the history and return every row of its five tables."""
    warehouse = create_empty_warehouse(spark)
    run_backfill(read_history(spark, data_dir), warehouse, run_date)
    return warehouse.read_all()


def daily_increment(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Load yesterday's live events into the existing warehouse and return all its rows."""
    warehouse = create_seeded_warehouse(spark, data_dir)
    run_daily_load(read_live(spark, data_dir), warehouse, run_date)
    return warehouse.read_all()


def backfill_then_daily(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Backfill, run five daily loads with the second repeated, and return daily row counts."""
    warehouse = create_empty_warehouse(spark)
    live_df = read_live(spark, data_dir)
    run_backfill(read_history(spark, data_dir), warehouse, run_date)
    for day_offset in (0, 1, 1, 2, 3, 4):
        run_daily_load(live_df, warehouse, run_date + day_offset * DAY)
    return warehouse.daily_counts()


def daily_restart(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Interrupt a daily load after the core table, restart it, and return row counts per stage."""
    warehouse = create_seeded_warehouse(spark, data_dir)
    live_df = read_live(spark, data_dir)
    rows_before = warehouse.row_counts()
    with stop_after("published core_data") as interrupt:
        run_daily_load(live_df, warehouse, run_date, progress=interrupt)
    rows_at_stop = warehouse.row_counts()
    run_daily_load(live_df, warehouse, run_date)
    rows_after = warehouse.row_counts()
    counts = [
        (name, rows_before[name], rows_at_stop[name], rows_after[name])
        for name in warehouse.tables
    ]
    return literal_rows(spark, _RESTART_REPORT_SCHEMA, counts)


def backfill_resume(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Interrupt a weekly extract halfway, with one week written but uncommitted, and resume it."""
    history_df = read_history(spark, data_dir)
    path = scratch_path(spark, "weekly-extract")
    interrupted_extract = WeeklyExtract(history_df, path, run_date)
    weeks = interrupted_extract.pending()
    midpoint = len(weeks) // 2
    interrupted_extract.finish(weeks[:midpoint])
    interrupted_extract.write(weeks[midpoint : midpoint + 1])

    resumed_extract = WeeklyExtract(history_df, path, run_date)
    resumed_extract.run()
    return resumed_extract.report()


def staged_backfill(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Backfill the existing warehouse, interrupting it once during extract and once during publish.

    Returns row counts per table and day after the failed publish and after the third attempt.
    """
    root = create_seeded_warehouse(spark, data_dir).root
    history_df = read_history(spark, data_dir)

    def attempt_backfill(**options) -> None:
        warehouse = Warehouse(spark, root)
        run_staged_backfill(
            history_df, warehouse.staging, warehouse, run_date, **options
        )

    def get_daily_counts(count_column: str) -> DataFrame:
        return (
            Warehouse(spark, root)
            .daily_counts()
            .withColumnRenamed("row_count", count_column)
        )

    for step in ("staged", "built core_data"):
        with stop_after(step) as interrupt:
            attempt_backfill(progress=interrupt)
    counts_at_failure_df = materialize(get_daily_counts("rows_at_failure"))
    attempt_backfill()
    counts_df = counts_at_failure_df.unionByName(
        get_daily_counts("rows_after"), allowMissingColumns=True
    ).fillna(0)
    totals = [F.sum(name).alias(name) for name in ("rows_at_failure", "rows_after")]
    return counts_df.groupBy("dataset", "event_day").agg(*totals)


def extra_columns_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load live events, then the feed with its extra columns, and return the four event tables."""
    warehouse = create_empty_warehouse(spark)
    load_events(read_live(spark, data_dir), warehouse)
    load_events(read_feed(spark, data_dir), warehouse, extra_columns=True)
    return warehouse.read_all(EVENT_TRANSFORMS)


def warehouse_csv_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the CSV warehouse and return each stored row with its count of matching CSV lines."""
    root = scratch_path(spark, "csv-warehouse")
    warehouse = create_empty_warehouse(spark)
    restore_files(read_warehouse_lines(spark, data_dir), root)
    valid_df = union_datasets(import_csv_warehouse(root, warehouse))
    counts_df = count_rows_by_side(
        stored=warehouse.read_all(EVENT_TRANSFORMS), copies=valid_df
    )
    stored_occurrences = F.explode(
        F.array_repeat("stored", F.col("stored").cast("int"))
    )
    return counts_df.withColumn("stored", stored_occurrences).drop("stored")


def missed_run_catchup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load live days missing from the core table and return their rows with the missed run date."""
    core_table = create_seeded_warehouse(spark, data_dir).core
    missed_days = load_missed_days(read_live(spark, data_dir), core_table)
    return core_table.read(missed_days).withColumn(
        "batch_date", F.date_add(day_of(), 1)
    )


def day_restatement(
    spark: SparkSession,
    data_dir: str,
    start_date: date = date(2024, 1, 12),
    end_date: date = date(2024, 1, 14),
) -> DataFrame:
    """Overwrite a date range in the core table from the live source, and return the table."""
    core_table = create_seeded_warehouse(spark, data_dir).core
    restate_days(read_live(spark, data_dir), core_table, start_date, end_date)
    return core_table.read()


def late_event_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed incrementally by arrival time and report rows added per run and event day."""
    loader = ArrivalTimeLoader(
        read_feed(spark, data_dir), create_empty_warehouse(spark).core
    )
    loader.catch_up()
    return loader.report()


def staged_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all staged CSV files into an empty warehouse and count its rows per table and day."""
    warehouse = create_empty_warehouse(spark)
    load_staged_csv(restore_staged_csv(spark, data_dir), warehouse)
    return warehouse.daily_counts()


def product_dimension_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product dimension from the history, upsert the live events, and return it."""
    dimension = ProductDimension(spark, scratch_path(spark, "products"))
    dimension.upsert(read_history(spark, data_dir), "history")
    dimension.upsert(read_live(spark, data_dir), "live")
    return dimension.read()


def revenue_summary_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the core table, load the live events into both tables, and return the summary."""
    core_table = create_seeded_warehouse(spark, data_dir).core
    summary = RevenueSummary(core_table, scratch_path(spark, "revenue-summary"))
    summary.rebuild()
    summary.load(read_live(spark, data_dir), "live")
    return summary.table.read()
