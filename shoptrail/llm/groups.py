"""Skew-tolerant grouping, filtering and sampling of corpus rows using built-in Spark functions."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.functions.text import quote_identifier

FILTER_WORDS = 1 << 20


def quoted_col(column: str) -> Column:
    """Reference a column by its literal name, even if the name contains dots."""
    return F.col(quote_identifier(column))


def sanitise_text(column: str) -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(quoted_col(column), F.lit("")))


def row_key(id_column: str, *content_columns: str) -> Column:
    """Build a composite key of ``id`` and a content hash, since ids may be null or duplicated."""
    values = [quoted_col(column) for column in content_columns]
    content_hash = F.xxhash64(*values, *[value.isNull() for value in values])
    return F.struct(quoted_col(id_column).alias("id"), content_hash.alias("content"))


def dedup_order() -> Column:
    """Build a sort key from ``key`` and a unique ``serial``: ascending id, nulls last."""
    return F.struct(F.col("key.id").isNull().alias("unnamed"), "key", "serial")


def attach_row_by_key(keys_df: DataFrame, df: DataFrame, key: Column) -> DataFrame:
    """Join each row of ``keys_df`` to one row of ``df`` on ``key``, added as the struct ``row``.

    Rows are deduplicated map-side before the shuffle. The join reuses that shuffle only if both
    join keys have exactly the same type, including field nullability.
    """
    key = key.cast(keys_df.schema["key"].dataType)
    deduped = df.select(key.alias("key"), F.struct("*").alias("row")).dropDuplicates(
        ["key"]
    )
    return deduped.join(keys_df, "key")


def select_rows_by_key(df: DataFrame, key: Column, keys_df: DataFrame) -> DataFrame:
    """Return one unchanged row of ``df`` for each row of ``keys_df``, matched on ``key``."""
    return attach_row_by_key(keys_df.select("key"), df, key).select("row.*")


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    **aggs: tuple[Callable[[Column | str], Column], Column | str],
) -> DataFrame:
    """Add each group's ``group_size`` and aggregates, given as ``name=(sum, min or max, value)``.

    Groups are salted by the hash of ``salt_by``, with as many salts as shuffle partitions. The
    final aggregation sees only one partial aggregate per salt. Keys must not be null.
    """
    num_salts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(salt_by), F.lit(num_salts)))
    aggs = {"group_size": (F.sum, F.lit(1)), **aggs}
    window = Window.partitionBy(*keys)
    per_salt = (
        salted.groupBy(*keys, "_salt")
        .agg(*[agg_fn(value).alias(name) for name, (agg_fn, value) in aggs.items()])
        .withColumns(
            {name: agg_fn(name).over(window) for name, (agg_fn, _) in aggs.items()}
        )
    )
    return salted.join(per_salt, [*keys, "_salt"]).drop("_salt")


def flag_candidate_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Add a ``wanted`` flag that is true where a row's ``key`` may be in ``keys_df``.

    Uses a single-hash Bloom filter to avoid shuffling ``df``. The bitmap is broadcast as at most
    ``FILTER_WORDS`` 64-bit words, regardless of the key count. The false positive rate is about
    1.5% per million keys, so use the flag only as a prefilter.
    """
    key_hash = F.xxhash64("key")
    word_index = F.pmod(F.shiftright(key_hash, 6), F.lit(FILTER_WORDS)).alias("_word")
    mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.pmod(key_hash, F.lit(64)).cast("int")
    )
    bitmap = keys_df.groupBy(word_index).agg(F.bit_or(mask).alias("_bits"))
    is_set = F.coalesce(F.col("_bits").bitwiseAND(mask) != 0, F.lit(False))
    probed = df.select("*", word_index).join(F.broadcast(bitmap), "_word", "left")
    return probed.select(*df.columns, is_set.alias("wanted"))


def deterministic_rand(*columns: Column | str) -> Column:
    """Hash the columns to a pseudo-random number in [0, 1) that is stable across retries."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(1 << 53)


def sample_within_budget(
    df: DataFrame, sample_key: Column, size: Column, budget: int, per: str | None = None
) -> DataFrame:
    """Sample distinct rows in ``sample_key`` order while their cumulative size fits the budget.

    ``sample_key`` should come from ``deterministic_rand``. If ``per`` names a boolean column, each
    of its values gets a separate budget. Rows larger than the whole budget are skipped.

    The input is scanned twice. The first pass shuffles only sample keys and sizes to estimate a
    key cutoff, and the second shuffles only the rows within that cutoff.
    """
    stratum = F.col(per) if per else F.lit(True)
    keyed = df.withColumns({"_ticket": sample_key, "_size": size, "_stratum": stratum})
    keyed = keyed.filter(F.col("_size") <= budget)
    distinct = keyed.select("_stratum", "_ticket", "_size").distinct()
    totals = dict(distinct.groupBy("_stratum").sum("_size").collect())
    stratum_size = F.when(F.col("_stratum"), totals.get(True, 0)).otherwise(
        totals.get(False, 0)
    )
    candidates = keyed.filter(F.col("_ticket") * stratum_size <= 2 * budget).distinct()
    running_size = F.sum("_size").over(
        Window.partitionBy("_stratum").orderBy("_ticket")
    )
    return (
        candidates.withColumn("_spent", running_size)
        .filter(F.col("_spent") <= budget)
        .select(*df.columns)
    )
