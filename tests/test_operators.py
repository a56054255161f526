"""Skew-safe operators match native window functions, native joins and brute-force results."""

import math
import random
from collections import Counter, defaultdict
from itertools import combinations
from unittest.mock import patch

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shoptrail.operators.components import find_connected_components
from shoptrail.operators.cooccurrence import CooccurrenceIndex
from shoptrail.operators.ordered import (
    RunningAggregate,
    exact_quantiles,
    with_next,
    with_positions,
    with_previous,
    with_running_aggregates,
)
from shoptrail.operators.propagation import propagate_until_converged
from shoptrail.operators.rows import literal_rows
from shoptrail.operators.skew import salted_join
from shoptrail.session import override_settings
from tests.support import (
    force_large_data_paths,
    assert_rows,
    get_shuffle_records_written,
)


@pytest.fixture
def table(spark):
    return lambda ddl, rows: literal_rows(spark, StructType.fromDDL(ddl), list(rows))


@pytest.fixture
def skewed(table):
    choice = random.Random(1).choice
    keys = [1, 1, 1, 1, 2, 3, None]
    values = [None, *range(-5, 6)]
    rows = [(n, choice(keys), choice(range(60)), choice(values)) for n in range(300)]
    return table("id long, key long, time long, value long", rows)


@pytest.fixture(
    params=["time div 7", "if(key = 1, time div 7, NULL)"], ids=["all cut", "one cut"]
)
def band(request, spark):
    return F.expr(request.param)


def test_running_aggregates_match_native_windows(skewed, band):
    asc_window, desc_window = (
        Window.partitionBy("key").orderBy(order("time")) for order in (F.asc, F.desc)
    )
    aggregates = {
        "total": RunningAggregate(F.sum, "value"),
        "least": RunningAggregate(F.min, "value", ahead=True),
    }
    assert_rows(
        with_running_aggregates(skewed, ["key"], ["time"], band, **aggregates),
        skewed.select(
            "*", F.sum("value").over(asc_window), F.min("value").over(desc_window)
        ),
    )


def test_previous_and_next_match_lag_and_lead(skewed, band):
    window = Window.partitionBy("key").orderBy("time", "id")
    for operator, window_func in [(with_previous, F.lag), (with_next, F.lead)]:
        assert_rows(
            operator(skewed, ["key"], ["time", "id"], band, neighbour="value"),
            skewed.select("*", window_func("value").over(window)),
        )


@pytest.mark.parametrize("keys", [[], ["key"]])
def test_positions_match_row_number(skewed, keys):
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy("time", "id"))
    assert_rows(
        with_positions(skewed, keys, ["time", "id"]), skewed.select("*", row_number)
    )


def test_quantiles_are_exact_across_signs_and_magnitudes(table):
    values = [-1e300, -2.5, -1e-9, 0.0, 0.0, 1e-9, 1.0, 1.001, 1.001, 1e300]
    df = table("key long, value double", [(1, value) for value in values] + [(2, 7.0)])
    quantiles_df = exact_quantiles(
        df, ["key"], "value", p10=10, p11=11, p50=50, p70=70, p100=100
    )
    assert_rows(quantiles_df, [(1, -1e300, -2.5, 0.0, 1.0, 1e300), (2, *[7.0] * 5)])


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_native_join(spark, table, skewed, how):
    lookup_df = table(
        "key int, name string", [(1, "hot"), (1, "twice"), (2, "cold"), (None, "none")]
    )
    with force_large_data_paths(spark):
        assert_rows(
            salted_join(skewed, lookup_df, ["key"], how),
            skewed.join(lookup_df, ["key"], how),
        )


def test_salted_join_spreads_hot_key_across_partitions(spark):
    df = spark.range(3_000).selectExpr("id", "if(id < 2500, 0, id) AS key")
    with force_large_data_paths(spark), override_settings(
        spark, {"spark.sql.adaptive.enabled": "false"}
    ):
        joined_df = salted_join(df, df.groupBy("key").count(), ["key"])
        partition_sizes_df = (
            joined_df.select(F.spark_partition_id().alias("task"))
            .groupBy("task")
            .count()
        )
        assert max(row["count"] for row in partition_sizes_df.collect()) < 750


def test_connected_components_of_chain_star_and_cycles(table):
    chain = random.Random(2).sample(range(100, 228), 128)
    star_edges = [(50, n) for n in range(-20, 20)]
    cycle_edges = [(300, 301), (301, 300), (400, 400)]
    edges = [*zip(chain, chain[1:]), *star_edges, *cycle_edges]
    expected = [(n, 100) for n in range(101, 228)] + [
        (n, -20) for n in [*range(-19, 20), 50]
    ]
    assert_rows(
        find_connected_components(table("a long, b long", edges)),
        [*expected, (301, 300)],
    )


def make_random_edges():
    rng = random.Random(3)
    adjacency = {n: rng.sample(range(30), 20 if n == 0 else 3) for n in range(28)}
    return [
        (n, target, 0.85 / len(targets))
        for n, targets in adjacency.items()
        for target in targets
    ]


@pytest.mark.parametrize(
    "edges",
    [
        make_random_edges(),
        [(n, n + 1, 1.0) for n in range(29)],
        [(0, 1, 0.9999), (1, 0, 1.0)],
        [],
    ],
    ids=["random", "chain", "lingering", "no edges"],
)
def test_propagation_solves_the_linear_system(table, edges):
    base_values = [float(n % 10 == 0) for n in range(30)]
    coefficients = np.eye(30)
    for source, target, weight in edges:
        coefficients[target, source] -= weight
    result_df = propagate_until_converged(
        table("node long, base double", enumerate(base_values)),
        table("source long, target long, weight double", edges),
        edges_per_salt=6,
    )
    actual = [value for _, value in sorted(result_df.collect())]
    assert actual == pytest.approx(
        np.linalg.solve(coefficients, base_values), rel=1e-8, abs=1e-10
    )


def test_propagation_shuffle_volume_does_not_grow_with_shuffle_partitions(spark):
    nodes_df = spark.range(400).selectExpr("id AS node", "1D AS base")
    targets_df = nodes_df.filter("node < 50").selectExpr(
        "node AS target", "0.01D AS weight"
    )
    edges_df = (
        nodes_df.filter("node >= 50").selectExpr("node AS source").crossJoin(targets_df)
    )

    def count_shuffle_records(num_partitions):
        records_before = get_shuffle_records_written(spark)
        with force_large_data_paths(spark), override_settings(
            spark, {"spark.sql.shuffle.partitions": num_partitions}
        ):
            assert_rows(
                propagate_until_converged(nodes_df, edges_df),
                [(n, 4.5 if n < 50 else 1.0) for n in range(400)],
            )
        return get_shuffle_records_written(spark) - records_before

    assert count_shuffle_records("48") < 1.1 * count_shuffle_records("4")


def make_random_groups():
    """Return small groups, plus large groups that share items absent from every small group."""
    rng = random.Random(4)
    groups = [set(rng.sample(range(12), rng.randint(1, 4))) | {0} for _ in range(60)]
    groups += [set(rng.sample(range(30), 14)) for _ in range(5)]
    return groups + [set(range(100, 112))] * 2


def count_itemsets(groups, size):
    return Counter(
        itemset for group in groups for itemset in combinations(sorted(group), size)
    )


@pytest.fixture(params=[4, 32], ids=["with large groups", "all listed"])
def memberships(table, request):
    rows = [
        (group_id, item)
        for group_id, group in enumerate(make_random_groups())
        for item in group
    ]
    return CooccurrenceIndex(
        table("group long, item long", rows), 2, max_listed=request.param
    )


def collect_pair_counts(pairs_df):
    return {
        tuple(sorted([row.item, row.other_item])): row.shared
        for row in pairs_df.collect()
    }


def test_pairs_meet_support_dependent_threshold(memberships):
    supports = count_itemsets(make_random_groups(), 1)
    expected = {
        (a, b): pair_count
        for (a, b), pair_count in count_itemsets(make_random_groups(), 2).items()
        if pair_count * 5 >= supports[a,] + supports[b,]
        and min(supports[a,], supports[b,]) >= 2
    }
    assert (
        collect_pair_counts(memberships.pairs(lambda a, b: F.ceil((a + b) / 5)))
        == expected
    )


def test_crawler_sessions_generate_few_candidate_pairs(spark, table):
    rng = random.Random(5)
    rows = [
        (group, item) for group in range(40) for item in rng.sample(range(3_000), 500)
    ]
    index = CooccurrenceIndex(table("group long, item long", rows), 5)
    with patch.object(
        CooccurrenceIndex,
        "_verified",
        lambda _, candidates_df, threshold: candidates_df,
    ):
        candidate_count = index.pairs(lambda a, b: F.ceil((a + b) / 3)).count()
    assert candidate_count < 40 * math.comb(500, 2) / 4


def get_top_two_neighbors(groups):
    neighbors = defaultdict(list)
    for (a, b), pair_count in count_itemsets(groups, 2).items():
        if pair_count >= 2:
            neighbors[a].append((-pair_count, b))
            neighbors[b].append((-pair_count, a))
    return [
        (a, b, -neg_count)
        for a, candidates in neighbors.items()
        for neg_count, b in sorted(candidates)[:2]
    ]


@pytest.mark.parametrize("widespread", [1, 4, 32])
def test_top_neighbors_match_brute_force(memberships, widespread):
    with patch("shoptrail.operators.cooccurrence.MAX_LISTED", widespread):
        neighbors_df = memberships.best_partners(count=2, min_shared=2)
    assert_rows(
        neighbors_df.select("item", "other_item", "shared"),
        get_top_two_neighbors(make_random_groups()),
    )


def test_frequent_itemsets_match_brute_force(memberships):
    counts_by_size = [
        count_itemsets(make_random_groups(), size) for size in range(2, 9)
    ]
    expected = {
        itemset: n
        for counts in counts_by_size
        for itemset, n in counts.items()
        if n >= 3
    }
    assert 4 <= max(map(len, expected)) < 8
    actual = memberships.frequent_sets(3).collect()
    assert sorted((tuple(sorted(itemset)), n) for itemset, n in actual) == sorted(
        expected.items()
    )


def test_two_large_groups_are_not_expanded_into_all_pairs(spark):
    df = spark.range(40_000).selectExpr("id % 2 AS group", "id div 2 AS item")
    neighbors_df = CooccurrenceIndex(df, 2).best_partners(count=2, min_shared=2)
    assert_rows(
        neighbors_df.groupBy("other_item").count(), [(0, 19_999), (1, 19_999), (2, 2)]
    )
