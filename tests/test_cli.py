"""End-to-end CLI tests covering the warehouse lifecycle."""

import pytest

from shoptrail.cli import main
from shoptrail.datasets.transforms import build_core_rows, build_revenue_rows
from shoptrail.schemas import CORE
from shoptrail.sources.csv_dataset import read_csv
from tests.support import assert_rows, data_dir, event, events


def test_commands_load_repair_and_export_warehouse(spark, warehouse, tmp_path):
    def run_command(command: str, *rows: tuple) -> list[int]:
        args = [*command.split(), "--warehouse", warehouse.root]
        if rows:
            events(spark, *rows).write.parquet(str(tmp_path / "source"), "overwrite")
            args += ["--source", str(tmp_path / "source")]
        main(args)
        assert_rows(
            warehouse.tables["revenue_data"].read(),
            build_revenue_rows(warehouse.core.read()),
        )
        return sorted(row.event_time.day for row in warehouse.ml.read().collect())

    daily_events = [event(f"2024-01-{day} 12:00") for day in (10, 15, 17)]
    assert run_command("backfill --run-date 2024-01-16", *daily_events) == [10]
    assert run_command("daily --run-date 2024-01-16", *daily_events) == [10, 15]
    assert run_command("catch-up", *daily_events) == [10, 15, 17]
    assert run_command(
        "restate --first 2024-01-10 --last 2024-01-15", daily_events[1]
    ) == [15, 17]
    run_command("repair --table core_data")
    run_command(f"export --table core_data --to {tmp_path}/export")
    assert_rows(read_csv(spark, f"{tmp_path}/export", CORE), warehouse.ml.read())


def test_import_accepts_default_spark_csv_format(spark, warehouse, tmp_path):
    core_df = build_core_rows(
        events(spark, event(brand='a "b", c'), event(brand=None), event(brand=None))
    )
    tz_aware_df = core_df.withColumn(
        "event_time", core_df["event_time"].cast("timestamp")
    )
    tz_aware_df.write.csv(f"{tmp_path}/old", header=True)
    csv_options = ["--csv", f"{tmp_path}/old", "--escape", "\\"]
    main(
        ["import", "--warehouse", warehouse.root, "--table", "core_data", *csv_options]
    )
    assert_rows(warehouse.core.read(), core_df.distinct())


def test_sweep_partitions_objects_by_retention_status(spark, tmp_path):
    listing_path = f"{data_dir('sf0.001')}/cache_objects.parquet"
    options = [
        "--run-date",
        "2024-01-16",
        "--retention-days",
        "30",
        "--to",
        str(tmp_path),
    ]
    main(["sweep", "--listing", listing_path, *options])
    retained_df, expired_df = (
        spark.read.parquet(f"{tmp_path}/status={s}") for s in ("kept", "expired")
    )
    assert (
        retained_df.count() + expired_df.count()
        == spark.read.parquet(listing_path).count()
    )
    assert retained_df.filter("age_days >= 30").isEmpty()
    assert expired_df.filter("age_days >= 30").count() == expired_df.count() > 0


def test_query_command_runs_builtin_query_by_name(spark, tmp_path):
    options = ["--data", data_dir("sf0.001"), "--to", f"{tmp_path}/result"]
    main(["query", "analytics.cohort_retention", *options])
    assert not spark.read.parquet(f"{tmp_path}/result").isEmpty()
    with pytest.raises(SystemExit, match="no query"):
        main(["query", "analytics.unheard_of", *options])
