"""Tests for the grouping and sampling helpers shared by all corpus operators."""

from unittest.mock import patch

from pyspark.sql import functions as F

from shoptrail.llm.groups import (
    sample_within_budget,
    flag_candidate_keys,
    deterministic_rand,
    with_group_aggregates,
)
from shoptrail.session import override_settings
from tests.llm.corpus import get_physical_plan
from tests.support import force_large_data_paths, assert_rows


def test_group_aggregates_spread_skewed_key_across_partitions(spark):
    df = spark.range(9_000).selectExpr("id", "if(id % 3 = 0, 0, id) AS key")
    settings = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.enabled": "false",
    }
    with force_large_data_paths(spark), override_settings(spark, settings):
        aggregated_df = with_group_aggregates(df, ["key"], "id", last=(F.max, "id"))
        result = aggregated_df.withColumn("task", F.spark_partition_id()).toPandas()
    skewed = result[result.key == 0]
    others = result[result.key > 0]
    assert (
        set(zip(skewed.group_size, skewed["last"])) == {(3_000, 8_997)}
        and len(skewed) == 3_000
    )
    assert (others.group_size == 1).all() and (others["last"] == others.id).all()
    assert skewed.task.value_counts().max() < 750


def test_bitmap_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(20_000).toDF("key")
    with patch("shoptrail.llm.groups.FILTER_WORDS", 64):
        flagged_df = flag_candidate_keys(df, df.where("key < 200"))
    assert "BroadcastHashJoin" in get_physical_plan(flagged_df)
    keys = {row.key for row in flagged_df.where("wanted").collect()}
    assert set(range(200)) < keys and len(keys) < 1_400


def test_sample_fills_budget_and_ignores_partitioning_and_duplicates(spark):
    df = spark.range(5_000).selectExpr(
        "id", "if(id = 1, 1e6, 1 + id % 9) AS size", "id % 100 = 0 AS rare"
    )

    def draw_sample(input_df):
        return sample_within_budget(
            input_df, deterministic_rand("id"), F.col("size"), 1_000, per="rare"
        )

    sampled_sizes = dict(draw_sample(df).groupBy("rare").sum("size").collect())
    assert 990 < sampled_sizes[False] <= 1_000
    assert sampled_sizes[True] == df.where("rare").agg(F.sum("size")).first()[0]
    assert_rows(draw_sample(df.union(df).repartition(7)), draw_sample(df))
