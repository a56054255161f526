"""Keeps events clustered by day so that tables can be written from them without a shuffle."""

from collections.abc import Collection, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.files import OwnFolder
from shoptrail.functions.text import quote_identifier
from shoptrail.functions.times import day_of
from shoptrail.session import materialize, override_settings, scratch_path
from shoptrail.warehouse.table import Day, Table, cluster_by_day

# Target task size for in-memory deduplication and sorting, in rows or Parquet bytes.
ROWS_PER_TASK = 500_000
BYTES_PER_TASK = 32 << 20
# Maximum number of 64-bit keys to broadcast.
MAX_BROADCAST_KEYS = 2_000_000


@contextmanager
def limit_scan_partition_size(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap the scan partition size so that write tasks can sort without spilling."""
    exceeds_limit = spark._jconf.filesMaxPartitionBytes() > BYTES_PER_TASK
    overrides = {"spark.sql.files.maxPartitionBytes": str(BYTES_PER_TASK)}
    with override_settings(spark, overrides if exceeds_limit else {}):
        yield


def can_broadcast(keys: DataFrame) -> bool:
    """Return whether a materialized DataFrame of 64-bit keys is small enough to broadcast."""
    return keys.count() <= MAX_BROADCAST_KEYS


def deduplicate_by_time(events: DataFrame, row_count: int | None = None) -> DataFrame:
    """Deduplicate and cluster rows by day in one shuffle, since duplicates share a timestamp.

    The input is first sampled for range partitioning, and counted unless ``row_count`` is given.
    The count only sets the number of tasks. Skewed timestamps are split by user and product.
    """
    row_count = events.count() if row_count is None else row_count
    keys = ["event_time", "user_id", "product_id"]
    num_partitions = row_count // ROWS_PER_TASK + 1
    if num_partitions > events.sparkSession.sparkContext.defaultParallelism:
        return events.repartitionByRange(num_partitions, *keys).distinct()
    return events.repartitionByRange(*keys).distinct()


def _digest(events: DataFrame) -> Column:
    return F.xxhash64(*map(quote_identifier, events.columns))


def _is_in_days(day: Column, days: Collection[Day]) -> Column:
    return F.when(day.isNull(), None in days).otherwise(
        day.isin(sorted(filter(None, days)))
    )


class DuplicateFinder:
    """Finds a table's duplicate rows incrementally, caching the results in scratch space.

    Duplicates share a day partition, and writes never reuse a file name, so only partitions whose
    files have changed since the last search are rescanned.
    """

    def __init__(self, table: Table):
        self._table = table
        self._searched: dict[Day, set[str]] = {}
        self._found: DataFrame | None = None
        self._folder: OwnFolder | None = None
        self._outdated: set[Day] = set()

    def find(self, events: DataFrame) -> DataFrame | None:
        """Return the distinct rows with a repeated hash, or None if too many to broadcast.

        ``events`` must be a full table scan with the same filter on every call.
        """
        files = self._table.files_behind(events)
        scanned = self._searched
        changed_days = {
            day for day in {*files, *scanned} if files.get(day) != scanned.get(day)
        }
        self._searched = {day: files[day] for day in files.keys() - changed_days}
        self._outdated |= changed_days
        duplicates = events.limit(0) if self._found is None else self._found
        duplicates = duplicates.filter(~_is_in_days(day_of(), self._outdated))
        if not changed_days:
            return duplicates
        digest = _digest(events)
        rows_to_scan = events.filter(
            _is_in_days(F.col(self._table.day_column), changed_days)
        )
        counts = rows_to_scan.groupBy(digest.alias("_digest")).count()
        duplicate_digests = materialize(counts.filter("count > 1").select("_digest"))
        if not duplicate_digests.isEmpty():
            if not can_broadcast(duplicate_digests.union(duplicates.select(digest))):
                return None
            matched = rows_to_scan.join(
                F.broadcast(duplicate_digests), digest == F.col("_digest"), "left_semi"
            )
            duplicates = self._keep(duplicates.union(matched.distinct()))
        self._searched = files
        return duplicates

    def _keep(self, duplicates: DataFrame) -> DataFrame:
        spark = self._table.spark
        previous_folder = self._folder
        folder = OwnFolder(spark, scratch_path(spark, "repeats"))
        self._found = materialize(cluster_by_day(duplicates), folder.path)
        self._folder, self._outdated = folder, set()
        if previous_folder:
            previous_folder.remove()
        return self._found


def deduplicate_clustered(events: DataFrame, search: DuplicateFinder) -> DataFrame:
    """Deduplicate stored events that are already clustered by day.

    Rows with a unique hash stay in their partition; only the rest are shuffled and compared in
    full. Falls back to ``deduplicate_by_time`` if there are too many repeated hashes to broadcast.
    """
    duplicates = search.find(events)
    if duplicates is None:
        return deduplicate_by_time(events)
    keys = duplicates.select(
        _digest(duplicates).alias("_digest"), day_of().alias("_day")
    )
    # Partitions are scanned at different times, so a hash is only valid within its own day.
    both_null = day_of().isNull() & F.isnull("_day")
    same_day = both_null | (F.datediff(day_of(), "_day") == 0)
    join_condition = (_digest(events) == F.col("_digest")) & same_day
    unique_rows = events.join(F.broadcast(keys), join_condition, "left_anti")
    # Adding zero normalizes -0.0 to 0.0, matching the behavior of distinct().
    float_cols = [name for name, dtype in events.dtypes if dtype in ("float", "double")]
    normalized = {
        name: F.col(quote_identifier(name)) + F.lit(0).cast("float")
        for name in float_cols
    }
    return unique_rows.withColumns(normalized).union(duplicates)
