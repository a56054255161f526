"""Query entry points that run each extraction and transformation step on a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shoptrail.datasets.extract import (
    extract_day,
    extract_history,
    filter_daily_window,
    filter_backfill_window,
)
from shoptrail.datasets.transforms import (
    build_core_rows,
    build_free_product_rows,
    build_ml_rows,
    build_revenue_rows,
)
from shoptrail.dates import RUN_DATE
from shoptrail.functions import categories
from shoptrail.operators.rows import (
    blanks_to_null,
    explain_incomplete_rows,
    incomplete_rows,
    set_union,
)
from shoptrail.sandbox import create_empty_warehouse
from shoptrail.schemas import EVENTS
from shoptrail.sources.parquet import read_core, read_feed, read_history, read_live
from shoptrail.warehouse.staging import EXTRACT, HISTORY_PREFIX, Staging


def _staging(spark: SparkSession) -> Staging:
    return create_empty_warehouse(spark).staging


def history_cutoff(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the raw history rows in the backfill window for ``run_date``."""
    return filter_backfill_window(read_history(spark, data_dir), run_date)


def daily_window(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the raw live rows in the daily window for ``run_date``."""
    return filter_daily_window(read_live(spark, data_dir), run_date)


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the history rows without cleaning them."""
    return set_union(read_history(spark, data_dir))


def union_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated union of the history, live and feed rows."""
    feed = read_feed(spark, data_dir).select(*EVENTS.names)
    return set_union(read_history(spark, data_dir), read_live(spark, data_dir), feed)


def category_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each history row's product and category path, with the path split into three levels."""
    paths = blanks_to_null(
        read_history(spark, data_dir).select("product_id", "category_code")
    )
    return paths.withColumns(categories.category_levels())


def history_extract(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Stage the deduplicated backfill events and return the staged dataset."""
    events = extract_history(read_history(spark, data_dir), run_date)
    return _staging(spark).replace(HISTORY_PREFIX + EXTRACT, events)


def daily_extract(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Stage the previous day's deduplicated live events and return the batch for ``run_date``."""
    batches = _staging(spark).batches()
    batches.write(extract_day(read_live(spark, data_dir), run_date), run_date)
    return batches.read(run_date)


def core_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage one core row per history row and return the staged dataset."""
    rows = build_core_rows(blanks_to_null(read_history(spark, data_dir)))
    return _staging(spark).replace("core_data", rows)


def revenue_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the revenue columns of every core row and return the staged dataset."""
    return _staging(spark).replace(
        "revenue_data", build_revenue_rows(read_core(spark, data_dir))
    )


def free_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage one row per distinct zero-price history event and return the staged dataset."""
    rows = build_free_product_rows(blanks_to_null(read_history(spark, data_dir)))
    return _staging(spark).replace("free_product_data", rows)


def error_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage a copy of every history row with a missing value and return the staged dataset."""
    rows = incomplete_rows(blanks_to_null(read_history(spark, data_dir)))
    return _staging(spark).replace("error_values", rows)


def error_values_any_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feed rows with a missing value in any column, listing the affected columns."""
    return explain_incomplete_rows(
        spark.read.parquet(f"{data_dir}/events_feed.parquet")
    )


def ml_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the ML dataset from the full core table and return the staged dataset."""
    return _staging(spark).replace("ml_data", build_ml_rows(read_core(spark, data_dir)))
