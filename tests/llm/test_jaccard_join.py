"""Tests for the Jaccard similarity join against a brute-force all-pairs reference."""

from contextlib import contextmanager
from random import Random
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from shoptrail.llm import queries
from shoptrail.llm.jaccard_join import (
    ChosenPathConfig,
    drop_near_duplicates,
    find_jaccard_clusters,
)
from shoptrail.llm.linking import label_connected_components, overlaps
from tests.llm.corpus import (
    brute_force_components,
    with_conflicting_columns,
    documents,
    generate_text,
    sample,
    table,
)
from tests.support import force_large_data_paths, assert_rows, data_dir


def ngrams(text):
    words = (text or "").lower().split()
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def brute_force_clusters(rows):
    def is_similar(left, right):
        overlap = len(left & right)
        return overlap and 5 * overlap >= 4 * (len(left) + len(right) - overlap)

    return brute_force_components(
        [(doc_id, ngrams(text)) for doc_id, text in rows], is_similar
    )


def apply_random_edits(text, num_edits, seed):
    words, rng = text.split(), Random(seed)
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}"
    return " ".join(words)


@contextmanager
def small_tasks(spark):
    with (
        force_large_data_paths(spark),
        patch("shoptrail.llm.jaccard_join.BLOCK_ROWS", 16),
        patch("shoptrail.llm.linking.EDGES_IN_ONE_TASK", 0),
    ):
        yield


def test_query_matches_brute_force_on_sample_data(spark):
    expected = brute_force_clusters(
        sample(spark, "documents").select("doc_id", "text").collect()
    )
    assert_rows(queries.near_copy_classes(spark, data_dir("sf0.01")), expected)


def test_links_are_deduplicated_across_runs_levels_and_tiles(spark):
    original = generate_text(1, 150)
    passage = generate_text(2, 60)
    chain_words = generate_text(3, 200).split()
    texts = [apply_random_edits(original, 1 + seed % 3, seed) for seed in range(70)] + [
        original
    ] * 30
    texts += [
        f"{passage} {generate_text(seed, 1 + seed % 40)}" for seed in range(100, 160)
    ]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 100, 7)]
    with small_tasks(spark):
        clusters_df = find_jaccard_clusters(
            documents(spark, texts), ChosenPathConfig(bucket_rows=8, max_depth=3)
        )
    assert_rows(clusters_df, brute_force_clusters(enumerate(texts)))


def test_meets_recall_at_threshold_and_rejects_pairs_below_it(spark):
    word_lists = [[f"w{pair}x{index}" for index in range(54)] for pair in range(400)]
    pair_lengths = [(54, 44) if pair < 300 else (54, 43) for pair in range(400)]
    texts = [
        " ".join(words[:length])
        for words, pair in zip(word_lists, pair_lengths)
        for length in pair
    ]
    clusters_df = find_jaccard_clusters(
        documents(spark, texts), ChosenPathConfig(recall=0.95, max_depth=1)
    )
    linked_ids = [row.doc_id for row in clusters_df.filter("n_links > 0").collect()]
    assert len(linked_ids) >= 0.93 * 600 and max(linked_ids) < 600


def test_higher_recall_or_depth_requires_more_runs():
    assert (
        ChosenPathConfig(recall=0.9).runs
        < ChosenPathConfig().runs
        < ChosenPathConfig(max_depth=8).runs
    )
    with pytest.raises(ValueError, match="cannot be met"):
        ChosenPathConfig(threshold=0.01)


def test_handles_edge_case_rows(spark):
    long_text = generate_text(4, 120_000)
    rows = [
        (0, None),
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "Two words"),
        (5, "two\tWORDS"),
    ]
    rows += [
        (6, "two words more"),
        (7, long_text),
        (8, apply_random_edits(long_text, 500, 1)),
    ]
    rows += [
        (9, long_text[: len(long_text) // 2]),
        (10, "again"),
        (10, "again"),
        (None, "again"),
    ]
    df = with_conflicting_columns(
        table(spark, "doc_id long, text string", rows), "node", "tokens"
    )
    expected_duplicates = [(10, 2, 10, True), (10, 2, 10, False), (None, 2, 10, False)]
    assert_rows(
        find_jaccard_clusters(df), brute_force_clusters(rows[:-3]) + expected_duplicates
    )
    deduplicated_df = drop_near_duplicates(df)
    assert deduplicated_df.dtypes == df.dtypes
    assert_rows(deduplicated_df.select("doc_id"), zip([0, 1, 2, 3, 4, 6, 7, 9, 10]))


def test_empty_input_returns_no_rows(spark):
    assert find_jaccard_clusters(documents(spark)).isEmpty()


SETS = st.lists(st.sets(st.integers(0, 12)), min_size=1, max_size=12)


@given(SETS, SETS)
def test_overlaps_returns_intersection_sizes(left, right):
    arrays = [pa.array(map(list, side), pa.list_(pa.int64())) for side in (left, right)]
    with patch("shoptrail.llm.linking._MATRIX_COLUMNS", 5):
        assert overlaps(*arrays).tolist() == [[len(a & b) for b in right] for a in left]


@given(st.lists(st.tuples(st.integers(0, 14), st.integers(0, 14))))
def test_connected_components_are_labelled_by_min_node_id(edges):
    nodes = [(node, node) for node in range(15)]
    expected = brute_force_components(
        nodes, lambda a, b: (a, b) in edges or (b, a) in edges
    )
    labels = label_connected_components(15, *np.array(edges, int).reshape(-1, 2).T)
    assert labels.tolist() == [min_id for _, _, min_id, _ in expected]
