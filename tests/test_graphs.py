"""Tests comparing the browsing models with dense-matrix solutions over paths built in Python."""

import math
from collections import Counter

import numpy as np
import pytest

from shoptrail.definitions import with_shared_views
from shoptrail.graphs.browsing import compute_pagerank, compute_purchase_probabilities
from shoptrail.graphs.queries import path_purchase_chance, product_pagerank
from tests.support import (
    BULK_BYTES,
    force_large_data_paths,
    assert_rows,
    make_large_events,
    connect_duckdb,
    event,
    events,
    assert_shuffle_bytes_below,
)

SESSIONS_SQL = """
SELECT list((event_time, product_id) ORDER BY event_time, product_id)
           FILTER (event_type = 'view' AND product_id IS NOT NULL) AS views,
       min(event_time) FILTER (event_type = 'purchase')
FROM session_events GROUP BY user_id, user_session HAVING views IS NOT NULL
"""


def sessions(folder):
    return connect_duckdb(folder).sql(with_shared_views(SESSIONS_SQL)).fetchall()


def build_transition_matrix(
    transitions: Counter, rows: list, columns: list
) -> np.ndarray:
    return np.array(
        [[transitions[row, column] for column in columns] for row in rows], dtype=float
    )


def test_pagerank_matches_stationary_distribution(spark, folder):
    paths = [[product for _, product in views] for views, _ in sessions(folder)]
    products = sorted({product for path in paths for product in path})
    transitions = Counter(
        (src, dst) for path in paths for src, dst in zip(path, path[1:]) if src != dst
    )
    weights = build_transition_matrix(transitions, products, products)
    in_weights = weights.sum(axis=0).tolist()
    weights[weights.sum(axis=1) == 0] = 1
    transition_matrix = 0.85 * weights / weights.sum(
        axis=1, keepdims=True
    ) + 0.15 / len(products)

    actual = sorted(product_pagerank(spark, folder).collect())
    assert [row[:2] for row in actual] == list(zip(products, in_weights))
    expected = np.linalg.matrix_power(transition_matrix, 256)[0]
    assert [row.score for row in actual] == pytest.approx(expected, rel=1e-9)


def test_purchase_probabilities_match_absorption_probabilities(spark, folder):
    transitions = Counter()
    for views, purchased_at in sessions(folder):
        path = [
            product
            for time, product in views
            if purchased_at is None or time <= purchased_at
        ]
        transitions.update(zip(path, [*path[1:], "buy" if purchased_at else "leave"]))
    products = sorted({src for src, _ in transitions})
    weights = build_transition_matrix(
        transitions, products, [*products, "buy", "leave"]
    )
    out_weights = weights.sum(axis=1)

    actual = sorted(path_purchase_chance(spark, folder).collect())
    assert [row[:2] for row in actual] == list(zip(products, out_weights.tolist()))
    expected = np.linalg.solve(np.diag(out_weights) - weights[:, :-2], weights[:, -2])
    assert [row.buy_chance for row in actual] == pytest.approx(expected, abs=1e-9)


def test_duplicate_views_in_skewed_session_do_not_change_edge_weights(spark):
    views = [event(f"2024-01-15 0{hour}:00", product_id=hour) for hour in range(4)]
    with force_large_data_paths(spark):
        ranks = compute_pagerank(
            events(spark, *views * 5, event(None, product_id=9))
        ).collect()
    assert sorted(row[:2] for row in ranks) == [(0, 0), (1, 1), (2, 1), (3, 1)]


def test_purchase_probabilities_shuffle_views_once_and_deduplicate_events(spark):
    duplicate_overrides = [
        {"price": 0.0},
        {"price": -0.0},
        {"brand": " "},
        {"brand": None},
    ]
    duplicate_overrides += [{"price": math.nan}] * 2
    views = [event(product_id=2, **overrides) for overrides in duplicate_overrides]
    source_df = events(
        spark, *make_large_events(), *views, event(event_type="purchase")
    )
    with force_large_data_paths(spark), assert_shuffle_bytes_below(
        spark, 1.5 * BULK_BYTES
    ):
        assert_rows(
            compute_purchase_probabilities(source_df), [(1, 100, 0.0), (2, 3, 1.0)]
        )
