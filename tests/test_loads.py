"""End-to-end load tests: idempotency, failure recovery, empty days and cleanup."""

import math
from datetime import date
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from shoptrail.datasets.transforms import build_core_rows, build_ml_rows
from shoptrail.files import Location
from shoptrail.functions.times import DAY, timestamp_literal
from shoptrail.plans.arrivals import ArrivalTimeLoader
from shoptrail.plans.backfill import run_backfill, run_staged_backfill
from shoptrail.plans.corrections import load_missed_days, reload_days, restate_days
from shoptrail.plans.daily import run_daily_load
from shoptrail.plans.product_dimension import ProductDimension
from shoptrail.plans.revenue_summary import RevenueSummary
from shoptrail.plans.weekly_extract import WeeklyExtract
from shoptrail.sandbox import stop_after
from shoptrail.schemas import SchemaMismatch
from shoptrail.session import materialize, scratch_path
from shoptrail.warehouse.erasure import erase_users
from shoptrail.warehouse.ledger import Ledger
from shoptrail.warehouse.staging import IncompleteDataset
from shoptrail.warehouse.store import Warehouse
from shoptrail.warehouse.table import Table
from tests.support import (
    BULK_BYTES,
    assert_rows,
    at,
    make_large_events,
    data_files,
    event,
    events,
    replicate_for_users,
    get_input_records_read,
    assert_shuffle_bytes_below,
    inject_failure,
)

RUN_DATE = date(2024, 1, 16)
EARLIER_EVENTS = [
    event("2024-01-10 08:00", price=0.0, user_id=1),
    event("2024-01-10 08:00", price=0.0, user_id=2),
    event("2024-01-15 00:00", brand=None),
]
YESTERDAY_EVENTS = [
    event("2024-01-15 00:00", brand=None),
    event(price=0.0, product_id=2),
]


def counts(warehouse):
    return list(warehouse.row_counts().values())


def test_backfill_overwrites_existing_data_and_cleans_up_staging(spark, warehouse):
    warehouse.merge_events(
        events(spark, event("2020-01-01", brand=None)), [date(2020, 1, 1)]
    )
    with inject_failure(Warehouse, "rebuild_ml_data"):
        run_backfill(events(spark, *EARLIER_EVENTS), warehouse, RUN_DATE)
    run_backfill(events(spark, *EARLIER_EVENTS, *EARLIER_EVENTS), warehouse, RUN_DATE)
    assert counts(warehouse) == [3, 3, 2, 1, 3]
    scratch_dir = Path(scratch_path(spark, "any").removeprefix("file:")).parent
    assert not list(scratch_dir.glob("extract-*"))


def test_source_failure_leaves_warehouse_unchanged(spark, warehouse):
    warehouse.core.replace(build_core_rows(events(spark, *EARLIER_EVENTS)))
    files_before = data_files(warehouse.root)
    error_expr = F.raise_error("connection lost").cast("string")
    with pytest.raises(Exception, match="connection lost"):
        run_backfill(
            events(spark, *EARLIER_EVENTS).withColumn("brand", error_expr),
            warehouse,
            RUN_DATE,
        )
    assert data_files(warehouse.root) == files_before


def test_daily_load_is_idempotent_and_deduplicates_backfill_overlap(spark, warehouse):
    run_backfill(events(spark, *EARLIER_EVENTS), warehouse, RUN_DATE)
    for _ in range(2):
        run_daily_load(events(spark, *YESTERDAY_EVENTS), warehouse, RUN_DATE)
        assert counts(warehouse) == [4, 4, 3, 1, 4]
    assert not data_files(warehouse.staging.root.path)


def test_daily_load_writes_nothing_for_empty_day(spark, warehouse):
    run_daily_load(events(spark, *YESTERDAY_EVENTS), warehouse, date(2024, 2, 1))
    assert not Path(warehouse.root).exists()


def test_daily_load_resumes_from_staged_batch(spark, warehouse):
    with inject_failure(Warehouse, "merge_events", call=2):
        run_daily_load(events(spark, *YESTERDAY_EVENTS), warehouse, RUN_DATE)
    assert counts(warehouse)[:4] == [2, 0, 0, 0]
    assert warehouse.staging.batches().dates() == [RUN_DATE]

    run_daily_load(events(spark), Warehouse(spark, warehouse.root), RUN_DATE)
    assert counts(warehouse) == [2, 2, 1, 1, 2]
    assert warehouse.staging.batches().dates() == []


def test_schema_mismatch_aborts_daily_load_before_any_write(spark, warehouse):
    events(spark, event()).write.parquet(f"{warehouse.root}/free_product_data")
    files_before = data_files(warehouse.root)
    with pytest.raises(SchemaMismatch):
        run_daily_load(events(spark, *YESTERDAY_EVENTS), warehouse, RUN_DATE)
    assert data_files(warehouse.root) == files_before


def test_ml_refresh_matches_full_rebuild_and_skips_unchanged_partitions(
    spark, warehouse
):
    daily_events = [event(f"2024-01-{day} 09:00") for day in (10, 11, 12)]
    warehouse.core.replace(build_core_rows(events(spark, *daily_events)))
    warehouse.refresh_ml_data()
    unchanged_files = data_files(warehouse.ml.day_folder(date(2024, 1, 10)).path)

    appended_rows = [daily_events[1], event("2024-01-11 10:00"), event(None)]
    warehouse.core.append(build_core_rows(events(spark, *appended_rows)))
    warehouse.core.replace_days(build_core_rows(events(spark)), [date(2024, 1, 12)])
    warehouse.refresh_ml_data()
    assert_rows(warehouse.ml.read(), build_ml_rows(warehouse.core.read()))
    assert unchanged_files and unchanged_files <= data_files(warehouse.ml.path)


def test_publish_skips_tables_without_staged_data(spark, warehouse):
    old_df = events(spark, event(brand=None))
    new_df = events(spark, *EARLIER_EVENTS)
    warehouse.merge_events(old_df, [date(2024, 1, 15)])
    warehouse.staging.replace("h_core_data", build_core_rows(new_df))
    skipped_tables = warehouse.publish_staged_history()
    warehouse.merge_batch("core_data", warehouse.staging.read("never_staged"))
    assert skipped_tables == ["revenue_data", "free_product_data", "error_values"]
    assert_rows(warehouse.core.read(), warehouse.staging.read("h_core_data"))
    assert_rows(warehouse.tables["error_values"].read(), old_df)


def test_batch_write_overwrites_only_its_own_partition(spark, warehouse):
    batches = warehouse.staging.batches()
    other_date = date(2024, 1, 17)
    batches.write(events(spark, event(user_id=1)), other_date)
    files_before = data_files(warehouse.root)
    batches.write(events(spark, event(user_id=2)), RUN_DATE)
    batches.write(events(spark, event(user_id=3)), RUN_DATE)
    batches.write(events(spark), other_date)
    assert_rows(
        batches.read().select("user_id", "batch_date"), [(1, other_date), (3, RUN_DATE)]
    )
    assert files_before < data_files(warehouse.root)


def test_expire_soft_deletes_batches_from_previous_runs(spark, warehouse):
    batch_dates = [date(2024, 1, day) for day in (9, 10, 17)]
    for day in batch_dates:
        warehouse.staging.batches().write(events(spark, event()), day)
    files_before = data_files(warehouse.root)
    batches = warehouse.staging.batches()
    assert batches.expire(RUN_DATE, days_old=7) == batch_dates[:1]
    assert batches.expire(RUN_DATE, days_old=0) == batch_dates[1:2]
    assert batches.dates() == batch_dates[2:] and batches.read(batch_dates[0]).isEmpty()
    assert data_files(warehouse.root) == files_before
    batches.write(events(spark, event()), batch_dates[0])
    assert batches.holds(batch_dates[0])


def test_weekly_extract_resumes_without_reprocessing_completed_weeks(spark, tmp_path):
    rows = [event(time) for time in ("2023-12-31 23:59", "2024-01-01", "2024-01-15")]
    source_df = events(spark, *rows, rows[1])
    with inject_failure(Ledger, "record", call=4):
        WeeklyExtract(source_df, str(tmp_path), RUN_DATE).run(weeks_per_step=1)
    completed_files = data_files(tmp_path / "events" / "week_start=2023-12-25")

    resumed = WeeklyExtract(source_df, str(tmp_path), RUN_DATE)
    resumed.run()
    assert_rows(
        resumed.report(),
        [
            (date(2023, 12, 25), 1, 1, 1),
            (date(2024, 1, 1), 2, 1, 2),
            (date(2024, 1, 15), 1, 1, 2),
        ],
    )
    assert_rows(resumed.staged.read().drop("week_start"), rows)
    assert completed_files and completed_files < data_files(tmp_path)
    with pytest.raises(ValueError, match="another run date"):
        WeeklyExtract(source_df, str(tmp_path), date(2024, 2, 1))


def test_weekly_extract_does_not_recount_planned_rows(spark, tmp_path):
    source_df = materialize(
        replicate_for_users(events(spark, event("2024-01-10")), 1_000)
    )
    extract = WeeklyExtract(source_df, str(tmp_path), RUN_DATE)
    weeks = extract.pending()
    records_before = get_input_records_read(spark)
    extract.finish(weeks)
    assert get_input_records_read(spark) - records_before < 2_500
    assert_rows(extract.staged.read().drop("week_start"), source_df)


def test_weekly_extract_includes_rows_arriving_after_planning(spark, tmp_path):
    early_row = event("2024-01-10")
    late_row = event("2024-01-11", user_id=None, price=math.nan)
    WeeklyExtract(events(spark, early_row), str(tmp_path), RUN_DATE).pending()
    resumed = WeeklyExtract(
        events(spark, early_row, late_row, late_row, event(None)),
        str(tmp_path),
        RUN_DATE,
    )
    resumed.run()
    assert_rows(resumed.staged.read().drop("week_start"), [early_row, late_row])


def test_catch_up_loads_missing_and_empty_partitions_once(spark, warehouse):
    existing_rows = [event("2024-01-12 01:00"), event("2024-01-13 01:00")]
    incoming_rows = [event(f"2024-01-{day} 02:00") for day in (12, 13, 14)]
    warehouse.core.replace(build_core_rows(events(spark, *existing_rows)))
    restate_days(events(spark), warehouse.core, date(2024, 1, 13), date(2024, 1, 13))
    source_df = events(spark, *incoming_rows, *incoming_rows)
    assert load_missed_days(source_df, warehouse.core) == [
        date(2024, 1, 13),
        date(2024, 1, 14),
    ]
    assert load_missed_days(source_df, warehouse.core) == []
    assert_rows(
        warehouse.core.read(),
        build_core_rows(events(spark, existing_rows[0], *incoming_rows[1:])),
    )


def test_event_is_assigned_to_run_by_first_arrival_time(spark, warehouse):
    def make_delivery(row, received_at):
        return events(spark, row).withColumn(
            "received_at", timestamp_literal(at(received_at))
        )

    feed_df = (
        make_delivery(event(user_id=1), "2024-01-16 09:11:00")
        .union(make_delivery(event(user_id=2), "2024-01-16 09:11:00.000001"))
        .union(make_delivery(event(user_id=1), "2024-01-19 00:00:00"))
    )
    with inject_failure(Ledger, "record"):
        ArrivalTimeLoader(feed_df, warehouse.core).run(RUN_DATE)
    loader = ArrivalTimeLoader(feed_df, warehouse.core)
    loader.catch_up()
    loader.run(RUN_DATE)
    event_day = date(2024, 1, 15)
    assert_rows(
        loader.report(),
        [(RUN_DATE, event_day, 1, 1), (date(2024, 1, 17), event_day, 1, 2)],
    )


def test_upsert_does_not_overwrite_product_attributes_with_stale_values(
    spark, tmp_path
):
    products = ProductDimension(spark, str(tmp_path / "products"))
    history_rows = [
        event("2024-01-01", brand="old"),
        event("2024-01-10", brand=None, price=5.0),
    ]
    live_df = events(spark, event("2024-01-05", brand="new", price=7.0))
    products.upsert(events(spark, *history_rows), "history")
    for load_id, change_type in [
        ("live", "updated"),
        ("live", "updated"),
        ("again", "unchanged"),
    ]:
        products.upsert(live_df, load_id)
        actual_df = products.read().select("last_seen", "brand", "price", "change_type")
        assert_rows(actual_df, [(at("2024-01-10"), "new", 5.0, change_type)])


def test_replayed_load_does_not_double_count_sales(spark, warehouse, tmp_path):
    old_row, new_row = (event(event_type="purchase", user_id=user) for user in (1, 2))
    warehouse.core.replace(build_core_rows(events(spark, old_row, old_row)))
    summary = RevenueSummary(warehouse.core, str(tmp_path / "summary"))
    summary.rebuild()
    with inject_failure(Table, "revise"):
        summary.load(events(spark, old_row, new_row), "live")
    for _ in range(2):
        summary.load(events(spark, old_row, new_row), "live")
    assert_rows(summary.table.read(), [(date(2024, 1, 15), "kitchen", 2, 20.0, 1)])


@pytest.mark.parametrize(
    "changed_days_only", [False, True], ids=["rebuilt", "refreshed"]
)
def test_daily_load_restores_truncated_ml_partition(
    spark, warehouse, changed_days_only
):
    run_backfill(events(spark, *EARLIER_EVENTS), warehouse, RUN_DATE)
    source_df = events(spark, *YESTERDAY_EVENTS)
    run_daily_load(source_df, warehouse, RUN_DATE, changed_days_only=changed_days_only)
    warehouse.ml.replace_days(build_core_rows(events(spark)), [date(2024, 1, 10)])
    run_daily_load(source_df, warehouse, RUN_DATE, changed_days_only=changed_days_only)
    assert_rows(warehouse.ml.read(), warehouse.core.read())


def test_rerun_loads_late_arriving_rows_when_batch_is_retained(spark, warehouse):
    for rows in (YESTERDAY_EVENTS[:1], YESTERDAY_EVENTS):
        run_daily_load(events(spark, *rows), warehouse, RUN_DATE, retention_days=30)
    assert warehouse.core.read().count() == 2


def test_partially_written_batch_expires_and_is_listed_for_cleanup(spark, warehouse):
    batch_dir = warehouse.staging.root / "extracted_data/batch_date=2024-01-10"
    events(spark, event()).write.parquet(batch_dir.path)
    assert warehouse.staging.batches().expire(RUN_DATE, days_old=0) == [
        date(2024, 1, 10)
    ]
    assert warehouse.leftovers() == [batch_dir.path]


def test_reloading_unchanged_day_preserves_row_counts(spark, warehouse):
    run_backfill(events(spark, *EARLIER_EVENTS), warehouse, RUN_DATE)
    reload_days(events(spark, *EARLIER_EVENTS * 2), warehouse, [date(2024, 1, 10)])
    assert counts(warehouse) == [3, 3, 2, 1, 3]


def test_corrupt_or_incomplete_staged_dataset_leaves_all_tables_unchanged(
    spark, warehouse
):
    run_backfill(events(spark, *EARLIER_EVENTS), warehouse, RUN_DATE)
    warehouse.staging.replace("h_core_data", build_core_rows(events(spark, event())))
    warehouse.staging.replace("h_error_values", events(spark, *EARLIER_EVENTS))
    staged_dir = Path(warehouse.staging.root.path) / "h_error_values"
    for file in data_files(staged_dir):
        # Corrupt the row data but leave the Parquet footer readable.
        file.write_bytes(b"PAR1" + bytes(40) + file.read_bytes()[44:])
        (file.parent / f".{file.name}.crc").write_bytes(b"")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        warehouse.publish_staged_history()
    events(spark, event()).write.parquet(str(staged_dir), "overwrite")
    with pytest.raises(IncompleteDataset):
        warehouse.publish_staged_history()
    assert counts(warehouse) == [3, 3, 2, 1, 3]


def test_staged_backfill_resumes_without_source_and_next_run_starts_fresh(
    spark, warehouse
):
    def backfill(source_df):
        run_staged_backfill(
            source_df, warehouse.staging, Warehouse(spark, warehouse.root), RUN_DATE
        )

    with inject_failure(Warehouse, "rebuild_ml_data"):
        backfill(events(spark, *EARLIER_EVENTS))
    error_expr = F.raise_error("connection lost").cast("timestamp_ntz")
    backfill(events(spark, event()).withColumn("event_time", error_expr))
    assert counts(warehouse) == [3, 3, 2, 1, 3]
    orphaned_dirs = warehouse.staging.root.names()

    backfill(events(spark, EARLIER_EVENTS[0]))
    assert counts(warehouse) == [1, 1, 1, 0, 1]
    assert warehouse.staging.root.names() == orphaned_dirs
    assert len(warehouse.staging.expired_folders()) == len(orphaned_dirs) == 1


def test_staged_backfill_publishes_tables_built_by_interrupted_run(spark, warehouse):
    edge_case_rows = [
        event(None),
        event("2024-01-11", price=math.nan, user_id=None, brand=" "),
    ]
    source_df = events(spark, *EARLIER_EVENTS * 2, *edge_case_rows * 2)
    with stop_after("built core_data") as on_progress:
        run_staged_backfill(
            source_df, warehouse.staging, warehouse, RUN_DATE, progress=on_progress
        )
    built_file_names = {
        file.name for file in data_files(warehouse.root) if ".next" in str(file)
    }
    assert counts(warehouse) == [0, 0, 0, 0, 0]

    run_staged_backfill(
        source_df, warehouse.staging, Warehouse(spark, warehouse.root), RUN_DATE
    )
    published_files = [
        file for table in warehouse.tables.values() for file in data_files(table.path)
    ]
    assert built_file_names and built_file_names < {
        file.name for file in published_files
    }
    assert counts(warehouse) == [4, 4, 2, 2, 4]


@pytest.mark.parametrize("change", ["restaged", "erased", "overwritten", "emptied"])
def test_publish_rebuilds_stale_successor_table(spark, warehouse, change):
    both_users_df = build_core_rows(events(spark, event(user_id=1), event(user_id=2)))
    one_user_df = both_users_df.filter("user_id = 1")
    warehouse.staging.replace(
        "h_core_data",
        both_users_df if change in ("restaged", "erased") else one_user_df,
    )
    with stop_after("built core_data") as on_progress:
        warehouse.publish_staged_history(progress=on_progress)
    mutations = {
        "restaged": lambda: warehouse.staging.replace("h_core_data", one_user_df),
        "erased": lambda: erase_users(warehouse, both_users_df.filter("user_id = 2")),
        "overwritten": lambda: warehouse.core.successor().replace(both_users_df),
        "emptied": lambda: warehouse.core.successor().replace_days(
            one_user_df.limit(0), [RUN_DATE - DAY]
        ),
    }
    mutations[change]()
    warehouse.publish_staged_history()
    assert_rows(warehouse.core.read(), one_user_df)


def test_publish_resumes_after_interrupted_table_swap(spark, warehouse):
    warehouse.core.replace(build_core_rows(events(spark, event())))
    staged_df = warehouse.staging.replace(
        "h_core_data", build_core_rows(events(spark, *EARLIER_EVENTS))
    )
    with stop_after("built core_data") as on_progress:
        warehouse.publish_staged_history(progress=on_progress)
    with inject_failure(Location, "rename", call=2):
        warehouse.core.switch_to_successor()
    warehouse.publish_staged_history()
    assert_rows(warehouse.core.read(), staged_df)


def test_daily_load_rebuilds_ml_table_without_shuffling_history(spark, warehouse):
    warehouse.core.replace(build_core_rows(events(spark, *make_large_events())))
    with assert_shuffle_bytes_below(spark, BULK_BYTES / 4):
        run_daily_load(events(spark, *YESTERDAY_EVENTS), warehouse, RUN_DATE)
    assert_rows(
        warehouse.ml.read(),
        build_core_rows(events(spark, *make_large_events(), *YESTERDAY_EVENTS)),
    )


@pytest.mark.parametrize(
    "broadcast_keys", [0, 100], ids=["many repeats", "few repeats"]
)
def test_ml_rebuild_removes_duplicates_but_keeps_rows_with_hash_collisions(
    spark, warehouse, broadcast_keys
):
    colliding_rows = [event(brand="x", price=None, user_id=None, user_session=None)]
    colliding_rows += [event(brand=None, price=None, user_id=None, user_session="x")]
    duplicates = [event(None), event(price=math.nan), event(price=0.0)]
    warehouse.core.replace(
        build_core_rows(
            events(spark, *colliding_rows, *duplicates, event(price=-0.0, user_id=2))
        )
    )
    warehouse.core.append(
        build_core_rows(events(spark, *duplicates, event(price=-0.0)))
    )
    with patch("shoptrail.warehouse.clustering.MAX_BROADCAST_KEYS", broadcast_keys):
        warehouse.rebuild_ml_data()
    expected_df = build_core_rows(
        events(spark, *colliding_rows, *duplicates, event(price=0.0, user_id=2))
    )
    assert sorted(map(repr, warehouse.ml.read().collect())) == sorted(
        map(repr, expected_df.collect())
    )


def test_subsequent_daily_load_scans_history_once_and_rewrites_ml_table(
    spark, warehouse
):
    history_df = replicate_for_users(events(spark, event("2024-01-10")), 5_000)
    warehouse.core.replace(
        build_core_rows(history_df.union(events(spark, event("2024-01-10"))))
    )
    warehouse.rebuild_ml_data()
    files_before = data_files(warehouse.ml.path)
    records_before = get_input_records_read(spark)
    run_daily_load(events(spark, *YESTERDAY_EVENTS), warehouse, RUN_DATE)
    assert 5_000 < get_input_records_read(spark) - records_before < 5_500
    assert not files_before & data_files(warehouse.ml.path)
    assert_rows(warehouse.ml.read(), build_ml_rows(warehouse.core.read()))


@pytest.mark.parametrize(
    "broadcast_keys", [3, 100], ids=["many repeats", "few repeats"]
)
def test_ml_rebuild_handles_added_and_removed_duplicates(
    spark, warehouse, broadcast_keys
):
    def write_and_verify_rebuild(write_fn, rows, *write_args):
        write_fn(build_core_rows(events(spark, *rows)), *write_args)
        with patch("shoptrail.warehouse.clustering.MAX_BROADCAST_KEYS", broadcast_keys):
            warehouse.rebuild_ml_data()
        assert_rows(warehouse.ml.read(), build_ml_rows(core.read()))

    core = Warehouse(spark, warehouse.root).core
    edge_case_rows = [
        event(None),
        event(price=math.nan, brand=None),
        event("2024-01-10", user_id=None),
    ]
    write_and_verify_rebuild(core.replace, [])
    write_and_verify_rebuild(
        core.append,
        [*edge_case_rows, event(category_code="nan")] * 2 + [event("2024-01-11")],
    )
    write_and_verify_rebuild(core.append, [event("2024-01-11")])
    write_and_verify_rebuild(
        core.replace_days, [event(None, user_id=2)], [date(2024, 1, 10)]
    )
    write_and_verify_rebuild(core.append, [event(None, user_id=2)])


def test_ml_rebuild_keeps_new_row_whose_hash_collides_with_existing_duplicate(
    spark, warehouse
):
    # xxhash64 skips nulls, so the old row's event_time collides with the new row's product_id.
    old_row = event("1970-01-01 00:00:01", event_type=None, product_id=None)
    new_row = event(None, event_type=None, product_id=1_000_000)
    expected_df = build_core_rows(events(spark, old_row, new_row))
    assert expected_df.select(F.xxhash64("*")).distinct().count() == 1
    for rows in ([old_row, old_row], [new_row]):
        warehouse.core.append(build_core_rows(events(spark, *rows)))
        warehouse.rebuild_ml_data()
    assert_rows(warehouse.ml.read(), expected_df)


def test_staged_backfill_shuffles_events_once(spark, warehouse):
    source_df = events(spark, *make_large_events(), *make_large_events()[:3])
    with assert_shuffle_bytes_below(spark, 1.5 * BULK_BYTES):
        run_staged_backfill(source_df, warehouse.staging, warehouse, RUN_DATE)
    assert counts(warehouse) == [100, 100, 0, 0, 100]
    assert_rows(
        warehouse.core.read(), build_core_rows(events(spark, *make_large_events()))
    )


@pytest.mark.parametrize("rows_per_task", [1, 1000], ids=["many tasks", "few tasks"])
def test_backfill_shuffles_events_once(spark, warehouse, rows_per_task):
    source_df = events(spark, *make_large_events(), *make_large_events()[:3])
    with (
        patch("shoptrail.warehouse.clustering.ROWS_PER_TASK", rows_per_task),
        assert_shuffle_bytes_below(spark, 1.5 * BULK_BYTES),
    ):
        run_backfill(source_df, warehouse, RUN_DATE)
    assert counts(warehouse) == [100, 100, 0, 0, 100]
    assert_rows(
        warehouse.core.read(), build_core_rows(events(spark, *make_large_events()))
    )
