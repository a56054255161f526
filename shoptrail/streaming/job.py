"""Shared streaming infrastructure: file sources, checkpoints and load IDs for batch replays."""

import math
import threading
import uuid
from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, StreamingQuery
from pyspark.sql.types import StructField, StructType

from shoptrail.files import Location
from shoptrail.functions.faults import any_of
from shoptrail.functions.text import quote_identifier
from shoptrail.session import override_settings, scratch_scope
from shoptrail.warehouse.table import LOAD_COLUMN

REPLAY_BATCHES = 3
_MIN_TASK_ROWS = 25_000

# Keep keyed state on disk and checkpoint only the changelog for each batch.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Per-type sentinels that never occur in source data, read as the default for a missing column.
_MISSING_COLUMN_SENTINELS = {
    "bigint": "-9223372036854770001L",
    "double": "-1.2345678901234567E-300D",
    "float": "-1.2345678E-37F",
    "string": "'absent 7c1d1f0e5b7a4c8f'",
    "timestamp_ntz": "TIMESTAMP_NTZ '9999-12-30 12:34:56.789012'",
}

_start_lock = threading.Lock()


def file_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Create a stream reader for new files of any age. Spark's default age limit is one week."""
    reader = spark.readStream.option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def watch_parquet(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files as they arrive in a directory, using the declared schema.

    The stream fails if a file has a missing or renamed column, or an incompatible column type.
    """
    fields, missing_checks = [], []
    for field in schema:
        sentinel = _MISSING_COLUMN_SENTINELS.get(field.dataType.simpleString())
        metadata = {"EXISTS_DEFAULT": sentinel} if sentinel else {}
        fields.append(StructField(field.name, field.dataType, metadata=metadata))
        missing_checks += (
            [F.expr(f"{quote_identifier(field.name)} <=> {sentinel}")]
            if sentinel
            else []
        )
    error = F.raise_error(
        F.concat(F.lit("a column is missing in "), "_metadata.file_path")
    )
    stream = (
        file_reader(spark, files_per_batch).schema(StructType(fields)).parquet(folder)
    )
    validated = stream.filter(F.when(any_of(missing_checks), error).otherwise(True))
    return validated.select(
        *[
            F.col(quote_identifier(name)).alias(name, metadata={})
            for name in schema.names
        ]
    )


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Drop duplicate rows from a stream, regardless of how late they arrive.

    The state holds a 128-bit hash per row, so each batch does lookups without rescanning old data.
    """
    columns = [F.col(quote_identifier(name)) for name in stream.columns]
    hash_inputs = *columns, *[column.isNull() for column in columns]
    hash_cols = {
        f"_hash{seed}": F.xxhash64(F.lit(seed), *hash_inputs) for seed in range(2)
    }
    return (
        stream.withColumns(hash_cols).dropDuplicates(list(hash_cols)).drop(*hash_cols)
    )


def is_untracked_by_state(load_id: str) -> Column:
    """Match all stored rows except those from this stream's earlier batches, which state tracks.

    Matching rows come from other loads or from a previous attempt at this batch. Files from earlier
    batches are skipped using their footer statistics.
    """
    prefix = load_id.rpartition("-")[0]
    stored_load_id = F.col(LOAD_COLUMN)
    return (
        stored_load_id.isNull()
        | (stored_load_id < prefix)
        | (stored_load_id >= load_id)
    )


def replay(df: DataFrame, folder: str, batches: int = REPLAY_BATCHES) -> DataFrame:
    """Write a table to a new directory and stream it back in roughly ``batches`` micro-batches."""
    spark = df.sparkSession
    rows_per_batch = math.ceil(df.count() / batches)
    rows_per_task = max(
        math.ceil(rows_per_batch / spark.sparkContext.defaultParallelism),
        _MIN_TASK_ROWS,
    )
    df.write.option("maxRecordsPerFile", min(rows_per_batch, rows_per_task)).parquet(
        folder
    )
    file_count = len(spark.read.schema(df.schema).parquet(folder)._jdf.inputFiles())
    return watch_parquet(spark, folder, df.schema, round(file_count / batches))


class StreamJob(ABC):
    """Base class for jobs that load micro-batches into tables with exactly-once semantics.

    The job directory holds the checkpoint and any tables the job maintains. A new instance using
    the same directory resumes from that checkpoint.
    """

    output_mode = "append"
    # Session settings that a stateful query captures when it starts.
    state_settings: dict[str, str] = {}

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    @abstractmethod
    def prepare(self, stream: DataFrame) -> DataFrame:
        """Build the streaming DataFrame whose micro-batches are passed to ``load``."""

    @abstractmethod
    def load(self, batch: DataFrame, load_id: str) -> None:
        """Write one batch. Must be idempotent, as a restart can replay it with the same ID."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the job's current result from its tables."""

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as ``"5 minutes"``, else ``availableNow``."""
        checkpoint = Location(self.spark, self.path) / "checkpoint"
        # Batch IDs restart with a new checkpoint, so load IDs include a per-checkpoint prefix.
        prefix_file = checkpoint / "load-prefix"
        if not prefix_file.exists():
            prefix_file.create(uuid.uuid4().hex)
        prefix = prefix_file.read_text()

        def load_batch(batch: DataFrame, batch_id: int) -> None:
            # Without caching, every action on the batch would reopen the state stores.
            if self.state_settings:
                batch.persist()
            try:
                with scratch_scope(self.spark):
                    self.load(batch, f"{prefix}-{batch_id:010d}")
            finally:
                batch.unpersist()

        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.prepare(stream)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", checkpoint.path)
            .trigger(**trigger)
            .foreachBatch(load_batch)
        )
        with _start_lock, override_settings(self.spark, self.state_settings):
            return writer.start()

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Load everything that has arrived since the last run, stop, and return the result."""
        self.start(stream).awaitTermination()
        return self.read()
