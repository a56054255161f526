"""Tests for curriculum-based data mixing."""

import math
import re
from collections import Counter

import pytest

from shoptrail.llm import queries
from shoptrail.llm.mixing import (
    Curriculum,
    mix_documents,
    plan_mix,
    with_stored_positions,
)
from shoptrail.session import override_settings
from tests.llm.corpus import with_conflicting_columns, get_physical_plan, sample, table
from tests.support import force_large_data_paths, assert_rows, data_dir

SCHEMA = "doc_id long, text string, source string"


def make_curriculum(spark, weights, **settings):
    schedules_df = table(spark, "source string, weights array<double>", weights.items())
    return Curriculum(schedules_df, **settings)


def compute_capped_targets(sizes, weights):
    """Compute per-source targets, capping each at 3x its source size and redistributing the excess."""
    capped = {}
    while True:
        remaining = sum(sizes.values()) - sum(capped.values())
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        targets = {
            source: remaining * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        newly_capped = {
            source: 3 * sizes[source]
            for source in uncapped
            if targets[source] > 3 * sizes[source]
        }
        if not newly_capped:
            return targets | capped
        capped |= newly_capped


def assert_meets_targets(rows, allocations):
    sizes = {row.doc_id: len(re.findall(r"[^ \t-\r]+", row.text or "")) for row in rows}
    source_by_id = {row.doc_id: row.source for row in rows}
    totals = Counter()
    allocated = Counter()
    for doc_id, size in sizes.items():
        totals[source_by_id[doc_id]] += size
    sorted_sources = sorted(totals, key=lambda source: (source is None, source))
    targets = compute_capped_targets(
        totals, {source: 1 + rank % 3 for rank, source in enumerate(sorted_sources)}
    )
    assert sorted(allocation.doc_id for allocation in allocations) == sorted(sizes)
    for doc_id, size, source_size, target, words, _ in allocations:
        source = source_by_id[doc_id]
        assert (size, source_size) == (sizes[doc_id], totals[source])
        assert target == pytest.approx(targets[source]) and words in (
            0,
            size,
            2 * size,
            3 * size,
        )
        allocated[source] += words
    for source, target in targets.items():
        max_size = max(
            size for doc_id, size in sizes.items() if source_by_id[doc_id] == source
        )
        assert abs(allocated[source] - target) <= max_size / 2


def test_query_meets_source_targets(spark):
    allocations_df = queries.curriculum_mix(spark, data_dir("sf0.01"))
    assert [dtype for _, dtype in allocations_df.dtypes[:5]] == [
        *["bigint"] * 3,
        "double",
        "bigint",
    ]
    assert_meets_targets(sample(spark, "documents").collect(), allocations_df.collect())


def test_caps_cascade_and_plan_is_independent_of_partitioning(spark):
    texts = {
        "Z": ["a b c"] * 400,
        "a": ["a"] * 5,
        "b": ["a\tb\n"] * 70,
        "c": [None, "", " "],
    }
    texts |= {
        "\uffff": ["a\u00a0b c"] * 90,
        "😀": ["a"] * 200,
        None: ["word " * 900, "a"],
    }
    rows = [
        (text, source)
        for source, source_texts in texts.items()
        for text in source_texts
    ]
    df = with_conflicting_columns(
        table(spark, SCHEMA, [(n, *row) for n, row in enumerate(rows)]), "target"
    )
    curriculum = queries.build_ramp_curriculum(df)
    allocations = plan_mix(df, curriculum).documents.collect()
    assert_meets_targets(df.collect(), allocations)
    with force_large_data_paths(spark):
        assert_rows(plan_mix(df.repartition(5), curriculum).documents, allocations)


def test_source_progress_follows_inverse_cdf_of_schedule(spark):
    sources = ["rising", "late", "even", "unlisted", "broken"]
    df = table(spark, SCHEMA, [(n, "word", sources[n % 5]) for n in range(500)])
    weights = {"rising": [0.0, 2.0], "late": [0.0, 0.0, 4.0], "even": [1.0]}
    plan = plan_mix(
        df, make_curriculum(spark, weights | {"broken": [math.nan, -1.0]}, volume=1.2)
    )
    ordered_rows = plan.order.orderBy("position").collect()
    assert [row.position for row in ordered_rows] == list(range(1, 601))
    assert [row.progress for row in ordered_rows] == sorted(
        row.progress for row in ordered_rows
    )

    quantiles = [(n + 0.5) / 200 for n in range(200)]
    inverse_cdfs = [math.sqrt, lambda q: (1 + math.sqrt(q)) / 2, lambda q: q]
    for source_index, inverse_cdf in enumerate(inverse_cdfs):
        source_rows = [row for row in ordered_rows if row.doc_id % 5 == source_index]
        assert [row.progress for row in source_rows] == pytest.approx(
            [inverse_cdf(p) for p in quantiles]
        )
        assert [row.epoch for row in source_rows] == [0] * 100 + [1] * 100


def test_documents_are_written_in_planned_order(spark, tmp_path):
    rows = [(n, "a " * (1 + n % 7), "xy"[n % 5 == 0]) for n in range(300)]
    rows += [
        rows[0],
        (None, "no id", "y"),
        (300, None, "y"),
        (301, "long " * 100_000, "z"),
    ]
    df = with_conflicting_columns(table(spark, SCHEMA, rows), "epoch", "progress")
    curriculum = make_curriculum(spark, {"x": [3.0, 1.0], "y": [1.0, 3.0]}, volume=0.01)
    mixed_df = mix_documents(df, curriculum)
    assert mixed_df.dtypes == df.dtypes
    assert "rangepartitioning" in get_physical_plan(
        mixed_df
    ) and "Python" not in get_physical_plan(mixed_df)

    with override_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        mixed_df.write.parquet(str(tmp_path / "mixed"))
    stored_df = with_stored_positions(spark.read.parquet(str(tmp_path / "mixed")))
    planned_df = plan_mix(df, curriculum).order.select("position", "doc_id")
    assert_rows(stored_df.select("position", "doc_id"), planned_df)


def test_empty_input_returns_empty_plan(spark):
    df = table(spark, SCHEMA)
    plan = plan_mix(df, queries.build_ramp_curriculum(df))
    assert plan.documents.isEmpty() and plan.order.isEmpty()
