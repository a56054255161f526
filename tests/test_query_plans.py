"""The physical plans have the properties that the jobs rely on at scale."""

import re
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark import SparkContext
from pyspark.sql import DataFrameWriter
from pyspark.sql.conf import RuntimeConfig

from shoptrail.analytics.revenue import sales, rank_top_brands
from shoptrail.datasets.extract import extract_day
from shoptrail.datasets.transforms import build_revenue_rows
from shoptrail.dates import RUN_DATE
from shoptrail.operators.components import find_connected_components
from shoptrail.operators.rows import find_new_rows
from shoptrail.quality import queries as quality
from shoptrail.session import materialize, scratch_path, scratch_scope
from shoptrail.sources.parquet import read_core, read_history, read_live
from shoptrail.sources.queries import csv_scan
from tests.support import force_large_data_paths, data_dir, data_files


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def sample():
    return data_dir("sf0.001")


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


def test_day_filter_is_pushed_down(spark, sample, plan_of):
    plan = plan_of(extract_day(read_live(spark, sample), RUN_DATE))
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(event_time.*LessThan\(event_time", plan
    )
    assert count_shuffles(plan) == 1


def test_sales_filter_is_pushed_down(spark, sample, plan_of):
    plan = plan_of(sales(read_history(spark, sample)))
    assert re.search(
        r"PushedFilters: .*EqualTo\(event_type,purchase\).*LessThan\(price", plan
    )


def test_revenue_scan_prunes_unused_columns(spark, sample, plan_of):
    plan = plan_of(build_revenue_rows(read_core(spark, sample)))
    assert "user_session" not in plan and count_shuffles(plan) == 0


def test_find_new_rows_uses_one_shuffle_and_no_join(spark, sample, plan_of):
    plan = plan_of(find_new_rows(read_live(spark, sample), read_history(spark, sample)))
    assert count_shuffles(plan) == 1 and "Join" not in plan


def test_csv_lines_are_split_once_without_shuffle_or_python_udf(spark, sample, plan_of):
    plan = plan_of(csv_scan(spark, sample))
    assert plan.count("regexp_extract_all") == 1
    assert count_shuffles(plan) == 0 and "Python" not in plan


def test_ranking_applies_partial_limit_before_shuffle(spark, sample, plan_of):
    plan = plan_of(rank_top_brands(read_history(spark, sample)))
    assert "row_number(), 10, Partial" in plan


def test_scratch_path_requires_checkpoint_dir_on_cluster(spark):
    with (
        patch.object(RuntimeConfig, "get", return_value=None),
        patch.object(SparkContext, "getCheckpointDir", return_value=None),
        patch.object(spark.sparkContext, "master", "yarn"),
        pytest.raises(RuntimeError, match="spark.checkpoint.dir"),
    ):
        scratch_path(spark, "rows")


@pytest.fixture
def all_plans(spark, sample, plan_of):
    """Provide a function that captures a query's scratch table and result plans for large input."""

    def explain(query) -> list[str]:
        original_write = DataFrameWriter.parquet
        plans = []

        def capture_plan_and_write(writer, path):
            plans.append(plan_of(writer._df))
            original_write(writer, path)

        with force_large_data_paths(spark), patch.object(
            DataFrameWriter, "parquet", capture_plan_and_write
        ):
            result_plan = plan_of(query(spark, sample))
        return [*plans, result_plan]

    return explain


def count_history_scans(plans: list[str]) -> int:
    return sum(plan.count("events_history.parquet") for plan in plans)


def test_only_suspected_bot_rows_are_deduplicated(all_plans):
    plans = all_plans(quality.bot_users)
    assert count_history_scans(plans) == 2 and count_history_scans(plans[-1:]) == 0
    assert re.search(
        r"(?s)\A[^\n]*\n[^\n]*\n\+- HashAggregate.*Join LeftSemi", plans[1]
    )


def test_forward_fill_scans_history_twice(all_plans):
    assert count_history_scans(all_plans(quality.error_repair)) == 2


def test_price_outlier_detection_does_not_materialize_events(all_plans):
    *scratch_plans, _ = all_plans(quality.price_outliers)
    assert all(
        "user_session" not in plan.rpartition("Output")[2] for plan in scratch_plans
    )


def test_iterations_and_scopes_clean_up_unused_scratch_tables(spark):
    scratch_root = Path(scratch_path(spark, "any").removeprefix("file:")).parent

    def list_scratch_tables():
        return {file.parent for file in data_files(scratch_root)}

    tables_before = list_scratch_tables()
    with scratch_scope(spark) as retain:
        components_df = find_connected_components(
            spark.range(40).selectExpr("id", "id + 1 AS next")
        )
        assert len(list_scratch_tables() - tables_before) == 1
        retained_df = retain(materialize(components_df))
    assert (
        len(list_scratch_tables() - tables_before) == 1
        and retained_df.filter("root = 0").count() == 40
    )
