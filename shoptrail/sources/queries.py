"""Queries over the staged CSV files in a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.dates import RUN_DATE
from shoptrail.functions.times import days_between
from shoptrail.operators.rows import literal_rows
from shoptrail.sandbox import restore_staged_csv
from shoptrail.schemas import EVENTS
from shoptrail.session import scratch_path
from shoptrail.sources.csv_lines import infer_column_types, rejected_lines
from shoptrail.sources.parquet import read_file_lines
from shoptrail.warehouse.quarantine import Quarantine


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid lines of all staged files as typed events."""
    return restore_staged_csv(spark, data_dir).read()


def batch_scan(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Read the typed events for a run date. The result is empty if its directory is missing."""
    batch = restore_staged_csv(spark, data_dir).read_batch(run_date)
    if batch is None:
        return literal_rows(spark, EVENTS).withColumn("batch_date", F.lit(run_date))
    return batch


def optional_scan(
    spark: SparkSession,
    data_dir: str,
    start_date: date = date(2024, 1, 12),
    end_date: date = date(2024, 1, 18),
) -> DataFrame:
    """Report batch presence, file count and row count for each run date in a range."""
    return restore_staged_csv(spark, data_dir).inventory(
        days_between(start_date, end_date)
    )


def csv_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine every line that cannot be parsed as an event and return the quarantined rows."""
    quarantine = Quarantine(spark, scratch_path(spark, "quarantine"))
    quarantine.add(rejected_lines(read_file_lines(spark, data_dir)))
    return quarantine.read()


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each staged file to reveal schema drift between files."""
    return infer_column_types(read_file_lines(spark, data_dir))
