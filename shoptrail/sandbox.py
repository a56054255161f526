"""Working copies in scratch space, so built-in queries never write to the data directory."""

from collections.abc import Iterator
from contextlib import contextmanager, suppress

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from shoptrail.functions.times import start_of_hour
from shoptrail.schemas import EVENTS
from shoptrail.session import scratch_path
from shoptrail.sources.csv_archive import restore_files
from shoptrail.sources.parquet import read_core, read_feed, read_file_lines
from shoptrail.sources.staged_csv import StagedCsv
from shoptrail.warehouse.store import ProgressCallback, Warehouse
from shoptrail.warehouse.table import Table


class SimulatedFailure(Exception):
    """Raised to deliberately abort a run and exercise failure recovery."""


@contextmanager
def stop_after(step: str) -> Iterator[ProgressCallback]:
    """Yield a progress callback that exits the block after the first step prefixed by ``step``."""

    def on_progress(completed_step: str) -> None:
        if completed_step.startswith(step):
            raise SimulatedFailure(completed_step)

    with suppress(SimulatedFailure):
        yield on_progress


def create_empty_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse in scratch space."""
    return Warehouse(spark, scratch_path(spark, "warehouse"))


def create_seeded_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a warehouse containing only a copy of the core table from ``data_dir``."""
    warehouse = create_empty_warehouse(spark)
    warehouse.core.replace(read_core(spark, data_dir))
    return warehouse


def create_streamed_table(spark: SparkSession, data_dir: str) -> Table:
    """Copy the feed as an hourly stream would write it: one file per event day and arrival hour."""
    table = Table(
        spark, scratch_path(spark, "streamed"), EVENTS, partition_by="event_time"
    )
    feed_df = read_feed(spark, data_dir)
    hour = start_of_hour("received_at").cast("string")
    hours = [value for (value,) in feed_df.select(hour).distinct().collect()]
    partition_id = (
        F.array_position(F.lit(hours).cast("array<string>"), hour) - 1
    ).cast("int")
    hourly_df = feed_df.repartitionById(max(len(hours), 1), partition_id)
    table.replace(hourly_df.select(*EVENTS.names), clustered=True)
    return table


def restore_staged_csv(spark: SparkSession, data_dir: str) -> StagedCsv:
    """Restore the archived lines in ``data_dir`` to CSV files in scratch space."""
    root = scratch_path(spark, "csv")
    restore_files(read_file_lines(spark, data_dir), root)
    return StagedCsv(spark, root)
