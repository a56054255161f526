"""Exact deduplication by progressive refinement, using only built-in functions.

Texts are duplicates if they are identical after removing ASCII whitespace. Candidates are narrowed
down by length and then by prefix hash, and only the remaining candidates are hashed in full. The
search never shuffles the text itself.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.llm.groups import (
    flag_candidate_keys,
    quoted_col,
    dedup_order,
    row_key,
    select_rows_by_key,
    with_group_aggregates,
)
from shoptrail.session import materialize, scratch_scope

WHITE_SPACE = " \t\n\v\f\r"
PREFIX_CHARACTERS = 256


def remove_white_space(text: Column) -> Column:
    """Normalise text for comparison by removing ASCII whitespace."""
    return reduce(lambda acc, char: F.replace(acc, F.lit(char)), WHITE_SPACE, text)


def _filter_duplicate_keys(df: DataFrame, *keys: str) -> DataFrame:
    return (
        with_group_aggregates(df, keys, "serial")
        .filter("group_size > 1")
        .drop("group_size")
    )


def _hash_candidates(
    texts: DataFrame, prefix_characters: int, hash_all: bool
) -> DataFrame:
    """Flag candidate duplicates as ``wanted`` by length and prefix, and compute their full hash."""
    normalised_text = remove_white_space(F.col("text"))
    row_id = F.monotonically_increasing_id().alias("serial")
    fingerprints = texts.select("key", normalised_text.alias("compared")).select(
        "key",
        row_id,
        F.octet_length("compared").alias("length"),
        F.xxhash64(F.substring("compared", 1, prefix_characters)).alias("prefix"),
    )
    with scratch_scope(texts.sparkSession) as materialize_result:
        same_length_df = materialize(
            _filter_duplicate_keys(materialize(fingerprints), "length")
        )
        same_prefix_df = _filter_duplicate_keys(same_length_df, "length", "prefix")
        digest = F.when(F.col("wanted") | hash_all, F.sha2(normalised_text, 256)).alias(
            "text_sha256"
        )
        char_count = F.length("text").alias("characters")
        flagged_df = flag_candidate_keys(texts, same_prefix_df)
        return materialize_result(
            flagged_df.select("key", row_id, char_count, "wanted", digest)
        )


def _flag_duplicates(
    documents: DataFrame,
    id_column: str,
    text_column: str,
    prefix_characters: int,
    hash_all: bool,
) -> DataFrame:
    texts = documents.select(
        row_key(id_column, text_column).alias("key"),
        F.coalesce(quoted_col(text_column), F.lit("")).alias("text"),
    )
    sort_key = F.struct(
        (-F.col("characters")).alias("brevity"), dedup_order().alias("row")
    )
    hashed_df = _hash_candidates(texts, prefix_characters, hash_all).withColumn(
        "claim", sort_key
    )
    candidates = hashed_df.filter("wanted")
    grouped_df = with_group_aggregates(
        candidates, ["text_sha256"], "serial", best=(F.min, "claim")
    )
    unique_df = hashed_df.filter("NOT wanted").withColumns(
        {"group_size": F.lit(1), "best": F.col("claim")}
    )
    return grouped_df.unionByName(unique_df).withColumn(
        "kept", F.expr("serial = best.row.serial")
    )


def find_exact_duplicates(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    prefix_characters: int = PREFIX_CHARACTERS,
    hash_all: bool = False,
) -> DataFrame:
    """Flag duplicates, returning each ID, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.

    The longest text in each group is kept, with ties broken by smallest ID. The hash is computed
    on the text without whitespace. It may be null for unique texts unless ``hash_all`` is set.

    Null text is treated as empty, so it matches any blank text. Texts are compared in full,
    regardless of length. Null IDs sort last. Identical rows are each counted and returned, and
    exactly one row per group is kept. Other columns are not read, and empty input yields an empty
    result.
    """
    return _flag_duplicates(
        documents, id_column, text_column, prefix_characters, hash_all
    ).select(
        F.col("key.id").alias(id_column),
        F.col("best.row.key.id").alias("keep_id"),
        "group_size",
        "kept",
        "text_sha256",
    )


def drop_exact_duplicates(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    prefix_characters: int = PREFIX_CHARACTERS,
) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` keeps, with all columns unchanged."""
    flagged_df = _flag_duplicates(
        documents, id_column, text_column, prefix_characters, hash_all=False
    )
    return select_rows_by_key(
        documents, row_key(id_column, text_column), flagged_df.filter("kept")
    )
