"""Read and write Parquet tables, with schema validation on read.

The built-in queries take a *data directory* that contains these tables as ``NAME.parquet``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shoptrail.schemas import (
    CORE,
    EVENTS,
    FEED,
    FILE_LINES,
    OBJECT_LISTING,
    SchemaMismatch,
    conform_to_schema,
)
from shoptrail.sources.footers import sample_file_per_schema

# Random session IDs account for much of an event's size, and Snappy cannot compress them.
EVENT_CODEC = "zstd"


def read_parquet(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read a Parquet file or directory, failing fast if any file does not match the schema.

    If no schema is given, the files' schemas only have to match each other.
    """
    df = spark.read.parquet(path)
    if len(df._jdf.inputFiles()) > 1:
        file_schemas = [
            set(sample.dtypes) for sample in sample_file_per_schema(spark, [path])
        ]
        if mismatched := set.union(*file_schemas) - set.intersection(*file_schemas):
            raise SchemaMismatch(
                f"only some files of {path} have the columns {sorted(mismatched)}"
            )
    return conform_to_schema(df, schema or df.schema)


def write_parquet(
    df: DataFrame, path: str, compression: str | None = None
) -> DataFrame:
    """Overwrite a Parquet directory and return a DataFrame that reads the written data."""
    df.write.parquet(path, "overwrite", compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the full event history, the source for backfills."""
    return read_parquet(spark, f"{data_dir}/events_history.parquet", EVENTS)


def read_live(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read recent events, the source for daily incremental loads."""
    return read_parquet(spark, f"{data_dir}/events_live.parquet", EVENTS)


def read_history_and_live(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the history and live event tables without deduplicating."""
    return read_history(spark, data_dir).union(read_live(spark, data_dir))


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the feed of event deliveries, each with its arrival time."""
    return read_parquet(spark, f"{data_dir}/events_feed.parquet", FEED)


def read_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read a snapshot of an existing warehouse's core table."""
    return read_parquet(spark, f"{data_dir}/warehouse_core.parquet", CORE)


def read_file_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archive of staged CSV files, one row per line."""
    return read_parquet(spark, f"{data_dir}/staged_lines.parquet", FILE_LINES)


def read_warehouse_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archive of a CSV-based warehouse, one row per line."""
    return read_parquet(spark, f"{data_dir}/warehouse_lines.parquet", FILE_LINES)


def read_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the inventory of the staging object store."""
    return read_parquet(spark, f"{data_dir}/cache_objects.parquet", OBJECT_LISTING)
