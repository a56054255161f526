"""Streaming jobs produce the same results regardless of batch boundaries and restarts."""

import math
import os
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from shoptrail.datasets.extract import clean_source_rows
from shoptrail.datasets.transforms import EVENT_TRANSFORMS
from shoptrail.definitions import sql_definitions
from shoptrail.sandbox import restore_staged_csv
from shoptrail.schemas import EVENTS
from shoptrail.sources.csv_lines import rejected_lines
from shoptrail.sources.parquet import (
    read_feed,
    read_file_lines,
    read_history,
    read_live,
)
from shoptrail.streaming.job import replay, watch_parquet
from shoptrail.streaming.loads import CsvIngest, Deduplication, WarehouseLoad
from shoptrail.streaming.monitors import CartPurchases, CurrentPrices, ErrorRate
from shoptrail.streaming.summaries import (
    FreeProductAlerts,
    HourlyRevenue,
    VisitSessionizer,
)
from shoptrail.warehouse.ledger import Ledger
from shoptrail.warehouse.store import Warehouse
from shoptrail.warehouse.table import Table
from tests.support import (
    SimulatedFailure,
    assert_matches_sql,
    assert_rows,
    at,
    data_files,
    event,
    events,
    get_shuffle_records_written,
    inject_failure,
)


def fail_after_second_batch(job):
    """Fail after the second batch is written but before Spark commits it, forcing a replay."""
    original_load, load_ids = job.load, []

    def failing_load(batch_df, load_id):
        original_load(batch_df, load_id)
        load_ids.append(load_id)
        if len(load_ids) == 2:
            raise SimulatedFailure("stopped on purpose")

    job.load = failing_load
    return job


JOBS = {
    "stream_warehouse_load": lambda spark, path, _: WarehouseLoad(
        Warehouse(spark, path), path
    ),
    "stream_dedup": lambda spark, path, _: Deduplication(spark, path),
    "stream_hourly_revenue": lambda spark, path, _: HourlyRevenue(spark, path),
    "stream_error_rate": lambda spark, path, _: ErrorRate(spark, path),
    "stream_free_product_alerts": lambda _, path, history_df: FreeProductAlerts(
        history_df, path
    ),
    "stream_sessions": lambda spark, path, _: VisitSessionizer(spark, path),
    "stream_cart_purchases": lambda spark, path, _: CartPurchases(spark, path),
    "stream_current_price": lambda spark, path, _: CurrentPrices(spark, path),
}


@pytest.mark.parametrize("name", JOBS)
def test_batch_replay_is_idempotent(spark, awkward_folder, tmp_path, name):
    source_df = (read_feed if name == "stream_dedup" else read_live)(
        spark, awkward_folder
    )
    stream_df = replay(source_df, str(tmp_path / "landing"))
    job_args = spark, str(tmp_path / "job"), read_history(spark, awkward_folder)
    with pytest.raises(Exception, match="on purpose"):
        fail_after_second_batch(JOBS[name](*job_args)).catch_up(stream_df)
    result_df = JOBS[name](*job_args).catch_up(stream_df)
    assert_matches_sql(result_df, sql_definitions()[name], awkward_folder)


def test_csv_files_are_ingested_exactly_once_across_restart(
    spark, awkward_folder, tmp_path
):
    files = restore_staged_csv(spark, awkward_folder)
    failing_job = fail_after_second_batch(CsvIngest(files, str(tmp_path)))
    with pytest.raises(Exception, match="on purpose"):
        failing_job.catch_up(failing_job.watch(files_per_batch=2))
    job = CsvIngest(files, str(tmp_path))
    ledger_df = job.catch_up(job.watch())
    assert_matches_sql(
        ledger_df, sql_definitions()["stream_csv_ingest"], awkward_folder
    )
    assert_rows(
        job.quarantine.read(), rejected_lines(read_file_lines(spark, awkward_folder))
    )


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that lands events and processes them with a new job on the same paths."""

    def run_job(job_factory, *rows):
        landing_path = str(tmp_path / "landing")
        events(spark, *rows).write.parquet(landing_path, "append")
        job = job_factory(spark, str(tmp_path / "job"))
        return job.catch_up(watch_parquet(spark, landing_path, EVENTS))

    return run_job


@pytest.mark.parametrize(
    "stop", [(Table, "revise"), (Ledger, "record")], ids=lambda stop: stop[1]
)
def test_mid_batch_failure_does_not_double_count_events(deliver, stop):
    sale = event("2024-03-10 02:30", event_type="purchase")
    with inject_failure(*stop):
        deliver(HourlyRevenue, sale)
    assert_rows(
        deliver(HourlyRevenue, sale), [(at("2024-03-10 02:00"), "kitchen", 1, 1, 10.0)]
    )


def warehouse_load(spark, path):
    return WarehouseLoad(Warehouse(spark, path), path)


def test_warehouse_load_reads_each_event_once(spark, tmp_path):
    source_df = events(spark, event(), event(price=0.0), event(brand=None))
    stream_df = replay(source_df, str(tmp_path / "landing"), batches=1)
    query = warehouse_load(spark, str(tmp_path / "job")).start(stream_df)
    query.awaitTermination()
    assert sum(progress.numInputRows for progress in query.recentProgress) == 3
    assert len(query.lastProgress.stateOperators) == 1


def test_warehouse_load_skips_redundant_deduplication_before_merge(spark, tmp_path):
    job = warehouse_load(spark, str(tmp_path / "job"))
    batch_df = events(spark, event(price=0.0)).withColumn(
        "dataset", F.lit("free_product_data")
    )
    with patch.object(Table, "merge") as mock_merge:
        job.load(batch_df, "stream-0")
    plans = [
        call.args[0]._jdf.queryExecution().toString()
        for call in mock_merge.call_args_list
    ]
    assert len(plans) == 4 and not any("Aggregate" in plan for plan in plans)


def test_events_identical_after_transform_are_deduplicated(spark, deliver, tmp_path):
    codes = [
        None,
        "unknown.unknown.unknown",
        " ",
        "unknown.unknown",
        "a.b.c.d",
        "a.b.c.e",
    ]
    codes += ["a.b", "a.b.", "a.", "a..c", "a", ".", "..", " . "]
    rows = [event(category_code=code) for code in codes]
    rows += [event(price=price) for price in (-0.0, 0.0, math.nan, math.nan, None)]
    rows += [
        event(price=0.0, **{name: None}) for name in EVENTS.names if name != "price"
    ]
    for batch in (rows[::2] * 2, rows):
        deliver(warehouse_load, *batch)
    tables = Warehouse(spark, str(tmp_path / "job")).tables
    for name, transform in EVENT_TRANSFORMS.items():
        expected = (
            transform(clean_source_rows(events(spark, *rows))).distinct().collect()
        )
        assert sorted(map(repr, tables[name].read().collect())) == sorted(
            map(repr, expected)
        )


def test_late_file_with_old_modification_time_is_ingested(spark, deliver, tmp_path):
    deliver(Deduplication, event(user_id=1))
    events(spark, event(user_id=2)).write.parquet(str(tmp_path / "delayed"))
    for file in data_files(tmp_path / "delayed"):
        os.utime(file, (at("2020-01-01").timestamp(),) * 2)
        file.rename(tmp_path / "landing" / file.name)
    assert_rows(deliver(Deduplication), [event(user_id=1), event(user_id=2)])


def test_late_event_does_not_overwrite_newer_price(deliver):
    for time, price in [("2024-01-15", 5.0), ("2024-01-14", 9.0), ("2024-01-13", 1.0)]:
        prices_df = deliver(CurrentPrices, event(time, price=price))
        assert_rows(prices_df.select("price", "priced_at"), [(5.0, at("2024-01-15"))])
    assert_rows(prices_df.select("lowest_price", "highest_price"), [(1.0, 9.0)])


def test_late_event_merges_two_sessions_across_midnight(deliver):
    start = "2024-01-15 23:20"
    end = "2024-01-16 00:20"
    assert deliver(VisitSessionizer, event(start), event(end)).count() == 2
    assert_rows(
        deliver(VisitSessionizer, event("2024-01-15 23:50")),
        [(1, at(start), at(end), 3, 0)],
    )


@pytest.mark.parametrize("order", [1, -1], ids=["cart first", "purchase first"])
def test_cart_matches_purchase_across_midnight_in_either_arrival_order(deliver, order):
    cart_ts = "2024-01-15 23:30"
    purchase_ts = "2024-01-16 00:30"
    for row in [
        event(cart_ts, event_type="cart"),
        event(purchase_ts, event_type="purchase"),
    ][::order]:
        matches_df = deliver(CartPurchases, row)
    assert_rows(matches_df, [(1, 1, at(cart_ts), at(purchase_ts))])


@pytest.mark.parametrize("job_type", [VisitSessionizer, CartPurchases, HourlyRevenue])
def test_late_event_does_not_rewrite_other_partitions(deliver, tmp_path, job_type):
    def get_other_partition_files():
        files = data_files(tmp_path / "job")
        return {
            file
            for file in files
            if ".draft" not in str(file) and "01-03" not in str(file)
        }

    deliver(
        job_type,
        *[event(f"2024-01-0{day} 12:00", event_type="cart") for day in range(1, 8)],
    )
    files_before = get_other_partition_files()
    deliver(job_type, event("2024-01-03 12:10", event_type="purchase"))
    assert len(files_before) >= 6 and get_other_partition_files() == files_before


@pytest.mark.parametrize(
    "name", ["warehouse_load", "dedup", "sessions", "cart_purchases"]
)
def test_small_batch_does_not_shuffle_existing_partition(spark, tmp_path, name):
    def process_batch(batch_df):
        batch_df.write.parquet(str(tmp_path / "landing"), "append")
        job = JOBS[f"stream_{name}"](spark, str(tmp_path / "job"), None)
        job.catch_up(watch_parquet(spark, str(tmp_path / "landing"), EVENTS))

    user_ids = F.explode(F.sequence(F.lit(1).cast("long"), F.lit(5_000)))
    process_batch(
        events(spark, event(event_type="cart")).withColumn("user_id", user_ids)
    )
    shuffle_records_before = get_shuffle_records_written(spark)
    process_batch(events(spark, event("2024-01-15 12:10", event_type="purchase")))
    assert 0 < get_shuffle_records_written(spark) - shuffle_records_before < 500
