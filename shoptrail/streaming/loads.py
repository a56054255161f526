"""Streaming jobs that ingest events into tables."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shoptrail.datasets.extract import clean_source_rows
from shoptrail.datasets.transforms import EVENT_TRANSFORMS, build_free_product_rows
from shoptrail.files import Location
from shoptrail.functions.categories import LEVELS, category_levels
from shoptrail.functions.faults import has_missing_value
from shoptrail.functions.prices import is_free
from shoptrail.operators.rows import literal_rows
from shoptrail.schemas import EVENTS, FILE_LINES, conform_to_schema
from shoptrail.session import run_concurrently, temporary_folder
from shoptrail.sources.staged_csv import TEXT_OPTIONS, StagedCsv
from shoptrail.streaming.job import (
    ROCKSDB_STATE_SETTINGS,
    StreamJob,
    file_reader,
    deduplicate_stream,
    is_untracked_by_state,
)
from shoptrail.warehouse.quarantine import Quarantine
from shoptrail.warehouse.store import SCHEMAS, Warehouse
from shoptrail.warehouse.table import Table

_FILE_EVENT_SCHEMA = StructType([FILE_LINES["object_name"], *EVENTS])
# Skip per-batch deduplication, since the stream has already dropped duplicates.
_BATCH_TRANSFORMS = EVENT_TRANSFORMS | {
    "free_product_data": partial(build_free_product_rows, distinct=lambda df: df)
}


def _project_column_for_table(table: str, column: str) -> Column:
    """Project an event column to what a table stores: its full value, category levels, or null."""
    table_cols = SCHEMAS[table].names
    if column in table_cols:
        return F.col(column)
    levels = [level for level in LEVELS if level in table_cols]
    return (
        F.concat_ws(".", *levels)
        if column == "category_code" and levels
        else F.lit(None)
    )


def _route_events(events: DataFrame) -> DataFrame:
    """Fan out each event to one row per target table, named in ``dataset``, in a single scan.

    Rows keep only what their table stores, so they are equal exactly when their output rows are.
    """
    filters = {
        "free_product_data": is_free(),
        "error_values": has_missing_value(EVENTS),
    }
    tables = F.array(
        *[F.when(filters.get(table, F.lit(True)), table) for table in EVENT_TRANSFORMS]
    )
    routed = events.withColumns(category_levels()).withColumn(
        "dataset", F.explode(tables)
    )

    def project_column(column: str) -> Column:
        cases = [
            F.when(routed.dataset == table, _project_column_for_table(table, column))
            for table in EVENT_TRANSFORMS
        ]
        return F.coalesce(*cases).alias(column)

    return routed.filter("dataset IS NOT NULL").select(
        "dataset", *map(project_column, EVENTS.names)
    )


class WarehouseLoad(StreamJob):
    """Routes incoming events to the warehouse's four event tables, dropping duplicates."""

    state_settings = ROCKSDB_STATE_SETTINGS

    def __init__(self, warehouse: Warehouse, path: str):
        super().__init__(warehouse.spark, path)
        self.warehouse = warehouse

    def prepare(self, stream: DataFrame) -> DataFrame:
        return deduplicate_stream(
            _route_events(clean_source_rows(conform_to_schema(stream, EVENTS)))
        )

    def load(self, batch: DataFrame, load_id: str) -> None:
        def merge_table(name: str) -> None:
            rows = _BATCH_TRANSFORMS[name](
                batch.filter(F.col("dataset") == name).drop("dataset")
            )
            self.warehouse.tables[name].merge(
                rows, days, load_id, is_untracked_by_state(load_id)
            )

        if days := self.warehouse.core.days_in(batch):
            run_concurrently(
                self.spark, [partial(merge_table, name) for name in EVENT_TRANSFORMS]
            )

    def read(self) -> DataFrame:
        return self.warehouse.read_all(EVENT_TRANSFORMS)


class Deduplication(StreamJob):
    """Deduplicates event deliveries into a table, regardless of how late duplicates arrive.

    Non-event columns, such as the delivery time, are not part of the deduplication key.
    """

    state_settings = ROCKSDB_STATE_SETTINGS

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.events = Table(
            spark, f"{self.path}/events", EVENTS, partition_by="event_time"
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return deduplicate_stream(clean_source_rows(stream.select(*EVENTS.names)))

    def load(self, batch: DataFrame, load_id: str) -> None:
        self.events.merge(
            batch, load_id=load_id, against=is_untracked_by_state(load_id)
        )

    def read(self) -> DataFrame:
        return self.events.read()


class CsvIngest(StreamJob):
    """Ingests each staged CSV file once as it arrives and quarantines invalid lines.

    Duplicate lines are preserved, so replays cannot be detected by comparing rows. Instead, each
    batch is written to its own directory, which a replay overwrites.
    """

    def __init__(self, files: StagedCsv, path: str):
        super().__init__(files.spark, path)
        self.files = files
        self.quarantine = Quarantine(self.spark, f"{self.path}/rejected_lines")
        self._events = Location(self.spark, self.path) / "events"

    def watch(self, files_per_batch: int | None = None) -> DataFrame:
        """Return this job's input stream. Files must be fully written when they appear."""
        reader = file_reader(self.spark, files_per_batch).options(**TEXT_OPTIONS)
        return reader.text(self.files.root.path)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select("value", "_metadata")

    def load(self, batch: DataFrame, load_id: str) -> None:
        target = self._events / f"load_id={load_id}"
        with temporary_folder(self.spark, "parsed") as work_dir:
            events, rejected = self.files.triage(batch, work_dir)
            run_concurrently(
                self.spark,
                [
                    lambda: events.write.parquet(target.path, "overwrite"),
                    lambda: self.quarantine.add(rejected),
                ],
            )

    def events(self) -> DataFrame:
        """Return all ingested events, each with its source file's ``object_name``."""
        if not self._events.exists():
            return literal_rows(self.spark, _FILE_EVENT_SCHEMA)
        return (
            self.spark.read.schema(_FILE_EVENT_SCHEMA)
            .parquet(self._events.path)
            .drop("load_id")
        )

    def read(self) -> DataFrame:
        """Return the event count and event time range for each ingested file."""
        events_by_file = self.events().groupBy("object_name")
        return events_by_file.agg(
            F.count("*").alias("row_count"),
            F.min("event_time").alias("first_time"),
            F.max("event_time").alias("last_time"),
        )
