"""Tests for exact deduplication."""

from hashlib import sha256
from unittest.mock import patch

from shoptrail.llm import queries
from shoptrail.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from shoptrail.llm.query_sql import EXACT_COPIES_SQL
from tests.llm.corpus import (
    assert_matches_sql,
    with_conflicting_columns,
    documents,
    get_physical_plan,
    generate_text,
    sample,
    table,
)
from tests.support import force_large_data_paths, assert_rows, data_dir

LONG_TEXT = generate_text(1, 150_000)


def test_query_matches_reference_sql(spark):
    result_df = queries.exact_copies(spark, data_dir("sf0.01"))
    assert_matches_sql(
        result_df, EXACT_COPIES_SQL, documents=sample(spark, "documents")
    )
    assert dict(result_df.dtypes)["group_size"] == "bigint"


def test_edge_case_texts_match_reference_sql_with_saturated_bitmap(spark):
    texts = [
        None,
        "",
        " \t\n\v\f\r",
        "a b",
        "ab",
        "a  b",
        "b  a",
        "a\u00a0b",
        "A b",
        "é😀",
        "é 😀",
    ]
    df = documents(
        spark,
        [*texts, LONG_TEXT + "x", LONG_TEXT + "y", LONG_TEXT + " x", *["copy"] * 200],
    )
    with patch("shoptrail.llm.groups.FILTER_WORDS", 1):
        result_df = find_exact_duplicates(with_conflicting_columns(df), hash_all=True)
    assert_matches_sql(result_df, EXACT_COPIES_SQL, documents=df)


def test_hashes_full_text_only_when_length_and_prefix_collide(spark):
    df = documents(spark, ["own length", "ab-1", "ab-2", "cd-3"])
    hashes = dict(
        find_exact_duplicates(df, prefix_characters=2)[
            "doc_id", "text_sha256"
        ].collect()
    )
    ab1, ab2 = (sha256(text).hexdigest() for text in (b"ab-1", b"ab-2"))
    assert hashes == {0: None, 1: ab1, 2: ab2, 3: None}


def test_keeps_one_row_per_duplicate_group_and_ranks_null_ids_last(spark):
    input_rows = [
        (1, "a"),
        (1, "a"),
        (None, "a"),
        (1, "b"),
        (None, "c"),
        (None, "c"),
        (2, "c "),
    ]
    df = with_conflicting_columns(table(spark, "doc_id long, text string", input_rows))
    assert_rows(
        find_exact_duplicates(df).drop("text_sha256"),
        [(1, 1, 3, True), (1, 1, 3, False), (None, 1, 3, False), (1, 1, 1, True)]
        + [(None, 2, 3, False), (None, 2, 3, False), (2, 2, 3, True)],
    )
    deduplicated_df = drop_exact_duplicates(df)
    assert deduplicated_df.dtypes == df.dtypes
    assert_rows(
        deduplicated_df,
        with_conflicting_columns(
            table(spark, "doc_id long, text string", input_rows[::3])
        ),
    )


def test_drop_duplicates_shuffles_texts_once_without_python_udfs(spark):
    with force_large_data_paths(spark):
        plan = get_physical_plan(
            drop_exact_duplicates(sample(spark, "documents", "sf0.001"))
        )
    assert plan.partition("FileScan")[0].count("Exchange") == 1
    assert "Python" not in plan


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(documents(spark)).isEmpty()
