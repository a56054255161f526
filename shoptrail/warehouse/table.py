"""A Parquet table, partitioned by day, whose writes can be retried after an interruption.

The table is a plain folder that any Spark job can read. It expects one writer at a time.
"""

import json
import uuid
from collections.abc import Callable, Collection
from datetime import date
from hashlib import sha256
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructType

from shoptrail.files import Location, with_safe_append
from shoptrail.functions.text import quote_identifier
from shoptrail.functions.times import day_of
from shoptrail.operators.rows import literal_rows, find_new_rows
from shoptrail.schemas import SchemaMismatch, conform_to_schema, schema_of
from shoptrail.sources.footers import sample_file_per_schema
from shoptrail.sources.parquet import EVENT_CODEC
from shoptrail.warehouse.ledger import Ledger

# None identifies the partition of rows with a null timestamp.
Day = date | None

LOAD_COLUMN = "load_id"
RETIRED_PREFIX = "retired-"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_APPROVED = "_APPROVED"
_BUILT_MARKER_PREFIX = "_BUILT-"
_DRAFT_MARKER = "_DRAFTED"

# Broadcast the incoming row hashes when merging at most SMALL_BATCH_ROWS into LARGE_TARGET_BYTES or more.
SMALL_BATCH_ROWS = 2_000_000
LARGE_TARGET_BYTES = 1 << 30


def _parse_day(partition: str) -> Day:
    value = partition.partition("=")[2]
    return None if value == _NULL_PARTITION else date.fromisoformat(value)


def cluster_by_day(events_df: DataFrame) -> DataFrame:
    """Cluster events by day once, so several tables can be written without another shuffle."""
    rebalanced_df = events_df.withColumn("_day", day_of()).hint("rebalance", "_day")
    return rebalanced_df.sortWithinPartitions("event_time").drop("_day")


class DayFiles(NamedTuple):
    """File statistics for a day partition. Any write to the partition changes ``version``."""

    files: int
    rows: int
    version: int


class Table:
    """A folder of Parquet files with a declared schema.

    ``partition_by`` names a date column, which becomes the partition column, or a timestamp
    column, from which the ``event_day`` partition column is derived. Duplicates share a partition,
    so a write only scans the partitions it touches. ``optional`` columns may be missing from
    inputs and files and default to null. ``write_filter`` is applied to the rows of every write.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: str | None = None,
        optional: Collection[str] = (),
        write_filter: Callable[[DataFrame], DataFrame] = lambda df: df,
    ):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.schema = schema
        self.partition_by = partition_by
        self.optional = optional
        self._admit = write_filter
        is_date_column = partition_by and schema[partition_by].dataType == DateType()
        self.day_column = partition_by if is_date_column else "event_day"
        self._columns = [quote_identifier(name) for name in schema.names]
        self._checked: set[str] = set()

    # Reading

    @property
    def folder(self) -> Location:
        """The table's folder. Accessing it completes or rolls back any interrupted swap."""
        self._settle_switch()
        return Location(self.spark, self.path)

    def exists(self) -> bool:
        """Return whether the table has ever been written."""
        return self.folder.exists()

    def size(self) -> int:
        """Return the table size in bytes, or 0 for a missing table."""
        return sum(folder.size() for folder in self._folders(None))

    def day_folder(self, day: Day) -> Location:
        """Return the partition folder for a day. The folder may not exist."""
        return self.folder / self._partition(day)

    def days(self) -> list[Day]:
        """List the days that have a partition folder."""
        return [_parse_day(name) for name in self.folder.names()]

    def days_in(self, df: DataFrame) -> list[Day]:
        """List the day partitions that ``df`` would be written to."""
        return [
            day for (day,) in df.select(day_of(self.partition_by)).distinct().collect()
        ]

    def read(self, days: Collection[Day] | None = None) -> DataFrame:
        """Read all rows, or ``days`` without listing other partitions. A missing table is empty."""
        return self._scan(self._folders(days)).select(*self._columns)

    def read_with_load(self, days: Collection[Day] | None = None) -> DataFrame:
        """Like ``read``, but include the ``load_id``, if any, of the merge that added each row."""
        return self._scan(self._folders(days)).select(*self._columns, LOAD_COLUMN)

    def added_by(self, load_id: str, days: Collection[Day] | None = None) -> DataFrame:
        """Return the rows inserted by merges with this load id, across all retries."""
        return (
            self.read_with_load(days)
            .filter(F.col(LOAD_COLUMN) == load_id)
            .drop(LOAD_COLUMN)
        )

    def daily_counts(self) -> DataFrame:
        """Count rows per day from Parquet footers. An unpartitioned table has one null day."""
        day = F.col(self.day_column) if self.partition_by else F.lit(None).cast("date")
        days_df = self._scan(self._folders(None)).select(day.alias(self.day_column))
        return days_df.groupBy(self.day_column).agg(F.count("*").alias("row_count"))

    def day_files(self, days: Collection[Day] | None = None) -> dict[Day, DayFiles]:
        """Return file statistics per non-empty partition, aggregated from footers on executors."""
        if not (folders := self._folders(days)):
            return {}
        file_hash = F.xxhash64("_metadata.file_name", "_metadata.file_size").alias(
            "file"
        )
        files_df = self._scan(folders).groupBy(self.day_column, file_hash).count()
        stats_df = files_df.groupBy(self.day_column).agg(
            F.count("*"), F.sum("count"), F.bit_xor("file")
        )
        return {day: DayFiles(*stats) for day, *stats in stats_df.collect()}

    def files_behind(self, scan_df: DataFrame) -> dict[Day, set[str]]:
        """Return the input file names per day for a scan of this table, without opening them."""
        files_by_day = {}
        for path in scan_df.inputFiles():
            partition, _, name = path[path.rindex(f"{self.day_column}=") :].partition(
                "/"
            )
            files_by_day.setdefault(_parse_day(partition), set()).add(name)
        return files_by_day

    def check(self, days: Collection[Day] | None = None) -> None:
        """Raise ``SchemaMismatch`` if the partition layout or a file's schema is not as declared.

        Validates every file in ``days`` (all days by default), and always the latest partition.
        """
        if self.path in self._checked:
            return
        folders = self._folders(days)
        if self.partition_by and (partitions := self.folder.names()):
            if not all(name.startswith(f"{self.day_column}=") for name in partitions):
                raise SchemaMismatch(
                    f"{self.path} is not partitioned by {self.day_column}"
                )
            folders += [] if days is None else [self.folder / partitions[-1]]
        if unchecked_paths := {folder.path for folder in folders} - self._checked:
            partition_column = self.partition_by and self.day_column
            file_schema = StructType(
                [field for field in self.schema if field.name != partition_column]
            )
            for sample_df in sample_file_per_schema(
                self.spark, sorted(unchecked_paths)
            ):
                conform_to_schema(
                    self._padded(sample_df.drop(LOAD_COLUMN)), file_schema
                )
            self._checked |= unchecked_paths

    # Writing

    def replace(self, df: DataFrame, clustered: bool = False) -> None:
        """Overwrite the table in place. Rows already ``clustered`` by day are not shuffled.

        A failure leaves the table empty, so use a ``successor`` instead if the table has readers.
        """
        writer = self._writer(self.fitted(df), clustered)
        writer.option("partitionOverwriteMode", "static").parquet(
            self.folder.path, "overwrite"
        )
        self._checked.add(self.path)

    def replace_once(self, df: DataFrame, clustered: bool = False) -> None:
        """Like ``replace``, but reuse intact output from a completed call on the same input files.

        ``df`` must depend only on its input files. Writes never reuse file names, so the names
        are enough to detect changed input.
        """
        input_files = sorted(df.inputFiles())

        def get_marker() -> Location:
            fingerprint = json.dumps(
                [input_files, self.schema.simpleString(), self.size()]
            )
            return self.folder / (
                _BUILT_MARKER_PREFIX + sha256(fingerprint.encode()).hexdigest()
            )

        if not get_marker().exists():
            self.replace(df, clustered)
            get_marker().create()

    def replace_days(
        self, df: DataFrame, days: Collection[Day] = (), clustered: bool = False
    ) -> None:
        """Overwrite the partitions present in ``df`` and truncate any of ``days`` that get no rows.

        The old files are kept until all new files are written.
        """
        df = self.fitted(df)
        self.check(())
        # A partition that still has one of its old files after the write received no rows.
        old_files = [(folder, folder.any_entry()) for folder in self._folders(days)]
        writer = self._writer(df, clustered).option("partitionOverwriteMode", "dynamic")
        writer.parquet(self.path, "overwrite")
        for folder, old_file in old_files:
            if old_file and old_file.exists():
                empty_df = literal_rows(self.spark, self.schema).drop(self.day_column)
                empty_df.write.parquet(folder.path, "overwrite")

    def append(self, df: DataFrame) -> None:
        """Append rows without deduplicating. Retry only if readers tolerate duplicates."""
        with_safe_append(self._writer(self.fitted(df))).parquet(self.folder.path)

    def merge(
        self,
        df: DataFrame,
        days: Collection[Day] | None = None,
        load_id: str | None = None,
        against: Column | None = None,
    ) -> None:
        """Insert distinct rows not yet in the table. Existing rows, even duplicates, are kept.

        ``days`` saves a pass over ``df`` and must cover all of its rows. ``load_id`` is stored
        with the inserted rows but ignored when comparing rows. ``against`` is a predicate that
        selects the existing rows that could match an incoming row; the others are not read.
        """
        df = self.fitted(df)
        if days is None and self.partition_by and self.exists():
            days = self.days_in(df)
        self.check(days)
        self.complete_revision()
        folders = self._folders(days)
        new_df = df.distinct()
        if folders:
            new_df = find_new_rows(df, self._rivals(df, folders, against))
        if load_id is not None:
            new_df = new_df.withColumn(LOAD_COLUMN, F.lit(load_id))
        with_safe_append(self._writer(new_df)).parquet(self.path)

    def revise(
        self,
        load_id: str,
        transform: Callable[[DataFrame], DataFrame],
        days: Collection[Day] | None = None,
        clustered: bool = False,
    ) -> None:
        """Rewrite ``days``, or the whole table, with ``transform``, exactly once per load id.

        The result is first written to a sibling draft table. An interruption before the draft is
        complete leaves the table untouched; after that, the next call reapplies the draft instead
        of recomputing it from a table that may already have changed.
        """
        self.complete_revision()
        if load_id in self._applied_loads():
            return
        self.check(days)
        draft = self.sibling("draft")
        draft.replace(transform(self.read(days)), clustered)
        partitions = None if days is None else [self._partition(day) for day in days]
        (draft.folder / _DRAFT_MARKER).create(json.dumps([load_id, partitions]))
        self.complete_revision()

    def complete_revision(self) -> None:
        """Apply the completed revision draft, if any, unless it is already recorded as applied."""
        draft = self.sibling("draft")
        applied_loads = self._applied_loads()
        marker = draft.folder / _DRAFT_MARKER
        if not marker.exists():
            return
        load_id, partitions = json.loads(marker.read_text())
        if load_id in applied_loads:
            return
        if partitions is None:
            self.replace(draft.read(), clustered=True)
        else:
            self.replace_days(
                draft.read(), list(map(_parse_day, partitions)), clustered=True
            )
        applied_loads.record(load_id)

    def successor(self) -> "Table":
        """Return the sibling table in which a replacement can be built and validated."""
        self._settle_switch()
        return self.sibling("next")

    def switch_to_successor(self) -> "Table":
        """Swap in the successor. The old table, if any, is retired and returned."""
        folder = self.folder
        successor = self._beside("next")
        retired = self.sibling(RETIRED_PREFIX + uuid.uuid4().hex)
        if folder.exists():
            if not (successor / _APPROVED).exists():
                (successor / _APPROVED).create()
            folder.rename(retired.folder)
        successor.rename(folder)
        self._checked.add(self.path)
        return retired

    def switch_days_to(self, source: "Table", days: Collection[Day]) -> None:
        """Swap in the given partitions from ``source``. The old ones are retired, not deleted."""
        folder, source_folder = self.folder, source.folder
        for partition in map(self._partition, days):
            (folder / partition).rename(self._beside("outgoing") / partition)
            (source_folder / partition).rename(folder / partition)
        self._settle_switch()

    def fitted(self, df: DataFrame) -> DataFrame:
        """Apply the write filter and conform to the table schema, or raise ``SchemaMismatch``."""
        return conform_to_schema(self._admit(self._padded(df)), self.schema)

    def sibling(self, suffix: str) -> "Table":
        """Return a table with the same schema and partitioning at ``<path>.<suffix>``."""
        path = self._beside(suffix).path
        return Table(self.spark, path, self.schema, self.partition_by, self.optional)

    # Helpers

    def _settle_switch(self) -> None:
        folder = Location(self.spark, self.path)
        successor = self._beside("next")
        if not folder.exists() and (successor / _APPROVED).exists():
            successor.rename(folder)
        outgoing = self._beside("outgoing")
        retired = self._beside(RETIRED_PREFIX + uuid.uuid4().hex)
        for partition in outgoing.names():
            is_replaced = (folder / partition).exists()
            (outgoing / partition).rename(
                (retired if is_replaced else folder) / partition
            )

    def _padded(self, df: DataFrame) -> DataFrame:
        missing_fields = [
            self.schema[name] for name in self.optional if name not in df.columns
        ]
        null_columns = [
            F.lit(None).cast(field.dataType).alias(field.name)
            for field in missing_fields
        ]
        return df.select("*", *null_columns) if null_columns else df

    def _beside(self, suffix: str) -> Location:
        return Location(self.spark, f"{self.path}.{suffix}")

    def _applied_loads(self) -> Ledger:
        return Ledger(self._beside("loads"))

    def _partition(self, day: Day) -> str:
        return f"{self.day_column}={day.isoformat() if day else _NULL_PARTITION}"

    def _folders(self, days: Collection[Day] | None) -> list[Location]:
        candidates = [self.folder]
        if days is not None and self.partition_by:
            candidates = [
                candidates[0] / name for name in sorted(set(map(self._partition, days)))
            ]
        return [folder for folder in candidates if folder.exists()]

    def _scan(self, folders: list[Location]) -> DataFrame:
        column_types = {field.name: field.dataType for field in self.schema}
        read_schema = schema_of(
            **column_types | {LOAD_COLUMN: StringType(), self.day_column: DateType()}
        )
        if not folders:
            return literal_rows(self.spark, read_schema)
        reader = self.spark.read.schema(read_schema).option("basePath", self.path)
        return reader.parquet(*[folder.path for folder in folders])

    def _rivals(
        self, incoming_df: DataFrame, folders: list[Location], against: Column | None
    ) -> DataFrame:
        """Return the existing rows that could match an incoming row, so only those are shuffled."""
        existing_df = self._scan(folders).filter("true" if against is None else against)
        existing_df = existing_df.select(*self._columns)
        if sum(folder.size() for folder in folders) < LARGE_TARGET_BYTES:
            return existing_df
        if incoming_df.count() > SMALL_BATCH_ROWS:
            return existing_df
        row_hash = F.xxhash64(*self._columns)
        hashes_df = F.broadcast(incoming_df.select(row_hash.alias("_digest")))
        return existing_df.join(hashes_df, row_hash == F.col("_digest"), "left_semi")

    def _writer(self, df: DataFrame, clustered: bool = False) -> DataFrameWriter:
        """Build a writer that emits few files. Rebalancing splits large days and coalesces small ones."""
        if not self.partition_by:
            return df.write
        df = df.withColumn(self.day_column, day_of(self.partition_by))
        if not clustered:
            df = df.hint("rebalance", self.day_column)
        sorted_df = df.sortWithinPartitions(self.day_column, self.partition_by)
        return sorted_df.write.partitionBy(self.day_column).option(
            "compression", EVENT_CODEC
        )
