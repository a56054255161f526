"""Schema drift in a single file fails the job; passing extra columns through is opt-in."""

from datetime import date
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from shoptrail.cli import main
from shoptrail.plans.backfill import run_backfill
from shoptrail.plans.daily import load_events, run_daily_load
from shoptrail.schemas import EVENTS, SchemaMismatch
from shoptrail.sources.parquet import read_parquet
from shoptrail.streaming.job import watch_parquet
from shoptrail.streaming.monitors import CurrentPrices
from shoptrail.warehouse.store import Warehouse
from tests.support import assert_rows, data_files, event, events

RUN_DATE = date(2024, 1, 16)
SCHEMA_DRIFT_CASES = {
    "renamed": lambda df: df.withColumnRenamed("event_time", "ts"),
    "missing": lambda df: df.drop("brand"),
    "retyped": lambda df: df.withColumn("price", F.col("price").cast("string")),
}


@pytest.fixture(params=SCHEMA_DRIFT_CASES)
def drift_into(request, spark):
    """Provide a function that writes three Parquet files, the second with a drifted schema."""

    def write_files(directory: Path) -> str:
        events_df = events(spark, event())
        for index, df in enumerate(
            [events_df, SCHEMA_DRIFT_CASES[request.param](events_df), events_df]
        ):
            df.write.parquet(str(directory), "append")
            for file in directory.glob("part-00*"):
                file.rename(directory / f"part-{index + 1} +%.parquet")
        return str(directory)

    return write_files


@pytest.mark.parametrize("few_files", [256, 0], ids=["on the spot", "by executors"])
def test_loads_fail_fast_on_source_schema_drift(spark, drift_into, tmp_path, few_files):
    source_path = drift_into(tmp_path / "my source")
    cli_args = [
        "--source",
        source_path,
        "--warehouse",
        str(tmp_path / "w"),
        "--run-date",
        "2024-01-16",
    ]
    with patch("shoptrail.sources.footers.FEW_FILES", few_files):
        with pytest.raises(SchemaMismatch):
            read_parquet(spark, source_path, EVENTS)
        for command in ("backfill", "daily"):
            with pytest.raises(SchemaMismatch):
                main([command, *cli_args])
    assert not (tmp_path / "w").exists()


def test_daily_load_fails_on_warehouse_schema_drift(spark, warehouse, drift_into):
    drift_into(
        Path(warehouse.tables["error_values"].day_folder(date(2024, 1, 15)).path)
    )
    files_before = data_files(warehouse.root)
    with pytest.raises(SchemaMismatch):
        run_daily_load(events(spark, event()), warehouse, RUN_DATE)
    assert data_files(warehouse.root) == files_before


def test_stream_fails_on_schema_drift(spark, drift_into, tmp_path):
    stream_df = watch_parquet(spark, drift_into(tmp_path / "landing"), EVENTS)
    job = CurrentPrices(spark, str(tmp_path / "job"))
    with pytest.raises(Exception, match="column is missing|TYPE_MISMATCH"):
        job.catch_up(stream_df)
    assert job.read().isEmpty()


def test_extra_columns_are_opt_in_and_written_only_to_error_table(spark, warehouse):
    base_df = events(spark, event("2024-01-14", brand=None))
    extended_df = events(spark, event(user_id=2), event(user_id=3, brand=None))
    extended_df = extended_df.select(
        F.expr("if(user_id = 2, ' ', 'app')").alias("sales.channel"), "*"
    )
    load_events(base_df, warehouse)
    files_before = data_files(warehouse.root)
    with pytest.raises(SchemaMismatch):
        run_daily_load(extended_df, warehouse, RUN_DATE)
    with pytest.raises(SchemaMismatch):
        run_daily_load(
            extended_df.drop("brand"), warehouse, RUN_DATE, extra_columns=True
        )
    assert data_files(warehouse.root) == files_before

    run_daily_load(
        extended_df, warehouse, RUN_DATE, retention_days=30, extra_columns=True
    )
    reopened = Warehouse(spark, warehouse.root)
    load_events(extended_df, reopened, extra_columns=True)
    run_daily_load(base_df, reopened, date(2024, 1, 15))
    errors_df = (
        reopened.tables["error_values"].read().select("user_id", "`sales.channel`")
    )
    assert_rows(errors_df, [(1, None), (2, None), (3, "app")])
    assert reopened.core.read().count() == reopened.ml.read().count() == 3
    with pytest.raises(SchemaMismatch):
        load_events(
            extended_df.withColumn("sales.channel", F.lit(1)),
            reopened,
            extra_columns=True,
        )

    run_backfill(extended_df, reopened, date(2024, 2, 1), extra_columns=True)
    channels_df = reopened.tables["error_values"].read().select("`sales.channel`")
    assert_rows(channels_df, [(None,), ("app",)])
