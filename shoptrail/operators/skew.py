"""Mitigates data skew by detecting hot keys and distributing their rows across tasks.

Only hot keys incur the cost of splitting. Hot key detection affects performance, never results.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from shoptrail.operators.rows import literal_rows
from shoptrail.schemas import schema_of

HOT_KEY_ROWS = 50_000
# Any key outside the 10,000 most frequent holds less than 1/10,000 of the rows.
MAX_HOT_KEYS = 10_000
# Many small salt buckets balance load better than a few large ones that may hash to the same task.
MIN_SALTS = 8
MAX_SALTS = 100_000

_SALT_COUNT_SCHEMA = schema_of(_digest=LongType(), _salts=LongType())


def _find_hot_keys(
    df: DataFrame, keys: Sequence[str], threshold: int
) -> dict[int, int]:
    """Return a mapping from each hot key's hash to its row count."""
    counts_df = df.groupBy(F.xxhash64(*keys)).count().filter(F.col("count") > threshold)
    return dict(counts_df.orderBy(F.desc("count")).take(MAX_HOT_KEYS))


def when_hot_key(value: Column, df: DataFrame, keys: Sequence[str]) -> Column:
    """Return ``value`` for keys that are hot in ``df``, otherwise null. Counts rows eagerly."""
    hot_key_hashes = ", ".join(map(str, _find_hot_keys(df, keys, HOT_KEY_ROWS)))
    is_hot = (
        f"xxhash64({', '.join(keys)}) IN ({hot_key_hashes})"
        if hot_key_hashes
        else "false"
    )
    return F.when(F.expr(is_hot), value)


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether Spark's size estimate is within the session's broadcast join threshold."""
    size_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return size_bytes <= df.sparkSession._jconf.autoBroadcastJoinThreshold()


def compute_min_tasks(df: DataFrame, rows_per_task: int) -> int:
    """Return the number of tasks needed to fit the rows and use all cores. Counts rows eagerly.

    An aggregation shuffles one row per key per task, so fewer, larger tasks shuffle less data.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return max(num_cores, df.count() // rows_per_task + 1)


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    fan_out: int = 1,
    count_in: DataFrame | None = None,
) -> DataFrame:
    """Join a deduplicated, possibly skewed ``df`` to a lookup with about ``fan_out`` rows per key.

    Salting is skipped if Spark will broadcast the lookup. Otherwise the keys are counted first;
    pass ``count_in`` to count them there if ``df`` is too expensive to compute twice. Each hot key
    gets salts in proportion to its row count, and only lookup rows for hot keys are replicated.
    The salt is a hash of the row, so task retries are deterministic.

    Unlike adaptive query execution (AQE), this also splits a skewed join that is adjacent to an
    aggregation on the same key.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would return the copies of lookup rows")
    threshold = max(HOT_KEY_ROWS // fan_out, 1)
    key_source_df = df if count_in is None else count_in
    hot_keys = (
        {}
        if fits_broadcast(lookup_df)
        else _find_hot_keys(key_source_df, join_keys, threshold)
    )
    if not hot_keys:
        return df.join(lookup_df, list(join_keys), how)

    salt_counts = [
        (key, min(MIN_SALTS * count // threshold, MAX_SALTS))
        for key, count in hot_keys.items()
    ]
    salt_counts_df = F.broadcast(
        literal_rows(df.sparkSession, _SALT_COUNT_SCHEMA, salt_counts)
    )
    key_hash = F.xxhash64(
        *[F.col(key).cast(df.schema[key].dataType) for key in join_keys]
    )
    num_salts = F.coalesce("_salts", F.lit(1))

    def add_salt(input_df: DataFrame, salt: Column) -> DataFrame:
        joined_df = input_df.withColumn("_digest", key_hash).join(
            salt_counts_df, "_digest", "left"
        )
        return joined_df.select(*input_df.columns, salt.alias("_salt"))

    salted_df = add_salt(df, F.pmod(F.xxhash64(*df.columns), num_salts))
    replicated_lookup_df = add_salt(
        lookup_df, F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_lookup_df, [*join_keys, "_salt"], how).drop(
        "_salt"
    )
