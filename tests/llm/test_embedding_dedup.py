"""Tests for embedding near-duplicate detection against brute-force pairwise comparison."""

import math
from unittest.mock import patch

import numpy as np
import pytest

from shoptrail.llm import queries
from shoptrail.llm.embedding_dedup import PivotIndex, find_cosine_components
from tests.llm.corpus import (
    brute_force_components,
    with_conflicting_columns,
    sample,
    table,
)
from tests.support import assert_rows, data_dir

SCHEMA = "vec_id long, embedding array<double>, label int"


def unit(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def rotate_to_cosine(vectors, cosine, rng):
    """Return vectors with exactly the given cosine similarity to the input unit vectors."""
    noise = rng.normal(size=vectors.shape)
    orthogonal = unit(noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors)
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def make_embeddings_df(spark, vectors):
    return table(
        spark, SCHEMA, [(n, vector, 0) for n, vector in enumerate(vectors.tolist())]
    )


def brute_force_clusters(df):
    items = [(row[0], (unit(np.array(row[1], float)), row[2])) for row in df.collect()]
    return brute_force_components(
        items, lambda a, b: a[1] == b[1] and a[0] @ b[0] >= 0.98
    )


def test_query_matches_brute_force_on_sample_data(spark):
    result_df = queries.embedding_components(spark, data_dir("sf0.01"))
    assert result_df.columns == ["vec_id", "n_links", "component_id", "kept"]
    assert_rows(result_df, brute_force_clusters(sample(spark, "embeddings")))


@pytest.mark.parametrize(
    "index",
    [PivotIndex(), PivotIndex(pivots=128, list_rows=8)],
    ids=["whole lists", "divided"],
)
def test_high_recall_just_above_threshold_and_no_links_just_below(spark, index):
    rng = np.random.default_rng(1)
    base = unit(rng.normal(size=(3_000, 64)))
    neighbors = rotate_to_cosine(base[:2_000], 0.9801, rng), rotate_to_cosine(
        base[2_000:], 0.9799, rng
    )
    result_df = find_cosine_components(
        make_embeddings_df(spark, np.vstack([base, *neighbors])), index
    ).toPandas()
    linked_df = result_df[result_df.n_links > 0]
    assert len(linked_df) >= 0.99 * 4_000
    assert (linked_df.n_links == 1).all() and (
        linked_df.component_id == linked_df.vec_id % 3_000
    ).all()
    assert linked_df.component_id.max() < 2_000


def test_handles_skew_when_a_third_of_rows_are_near_duplicates(spark):
    rng = np.random.default_rng(2)
    base = unit(rng.normal(size=(300, 32)))
    near_duplicates = rotate_to_cosine(np.tile(base[0], (150, 1)), 0.99, rng)
    df = make_embeddings_df(
        spark, np.vstack([base, near_duplicates, near_duplicates[:20]])
    )
    with patch("shoptrail.llm.embedding_dedup.BLOCK_ROWS", 64):
        assert_rows(
            find_cosine_components(df, PivotIndex(list_rows=32, max_depth=2)),
            brute_force_clusters(df),
        )


def test_finds_all_links_in_dense_cluster_with_long_inverted_lists(spark):
    rng = np.random.default_rng(3)
    base = unit(rng.normal(size=(4_000, 64)))
    dense_cluster = rotate_to_cosine(np.tile(base[0], (1_000, 1)), 0.93, rng)
    vectors = np.vstack(
        [base, dense_cluster, rotate_to_cosine(dense_cluster, 0.9801, rng)]
    )
    expected = np.array([(vectors @ vector >= 0.98).sum() - 1 for vector in vectors])
    result_df = find_cosine_components(
        make_embeddings_df(spark, vectors), PivotIndex(pivots=1024, list_rows=8)
    )
    result_df = result_df.toPandas().sort_values("vec_id")
    assert result_df.n_links.sum() == expected.sum() == 2_000
    assert (result_df.n_links == expected).all()
    assert result_df.component_id.tolist() == [*range(5_000), *range(4_000, 5_000)]


def test_handles_edge_case_vectors_labels_and_ids(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ]
    singletons = [(vector, 1) for vector in invalid_vectors * 2] + [
        ([1.0, 0.0], None)
    ] * 2
    singletons += [([1.0, 0.0], 2), ([1.0, 0.0, 0.0], 1)]
    chain = [
        (20, [1.0, 0.0], 1),
        (21, [1e300, 1.7e299], 1),
        (22, [1e-300, 3.5e-301], 1),
    ]
    duplicates = [(30, [0.0, 1.0], 1), (30, [0.0, 1.0], 1), (None, [0.0, 2.0], 1)]
    df = table(
        spark,
        SCHEMA,
        [(n, *row) for n, row in enumerate(singletons)] + chain + duplicates,
    )
    assert_rows(
        find_cosine_components(
            with_conflicting_columns(df, "vector", "group"), label_column="label"
        ),
        [(n, 0, n, True) for n in range(len(singletons))]
        + [(20, 1, 20, True), (21, 2, 20, False), (22, 1, 20, False)]
        + [(30, 2, 30, True), (30, 2, 30, False), (None, 2, 30, False)],
    )


def test_empty_input_returns_no_rows(spark):
    assert find_cosine_components(table(spark, SCHEMA)).isEmpty()
