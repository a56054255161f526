"""Tests for compaction and user erasure, including partition isolation and failure recovery."""

from datetime import date
from unittest.mock import patch

import pytest

from shoptrail.cli import main
from shoptrail.datasets.transforms import build_core_rows
from shoptrail.files import Location
from shoptrail.plans.backfill import run_backfill, run_staged_backfill
from shoptrail.plans.corrections import reload_days, restate_days
from shoptrail.plans.daily import run_daily_load
from shoptrail.schemas import EVENTS
from shoptrail.warehouse.compaction import compact_closed_days
from shoptrail.warehouse.erasure import TABLES_WITH_USERS, erase_users
from shoptrail.warehouse.store import Warehouse
from shoptrail.warehouse.table import Table
from tests.support import (
    BULK_BYTES,
    force_large_data_paths,
    assert_rows,
    make_large_events,
    data_files,
    event,
    events,
    assert_shuffle_bytes_below,
    inject_failure,
)

RUN_DATE = date(2024, 1, 16)
BATCH = [
    event("2024-01-14"),
    event(),
    event(user_id=2),
    event("2024-01-16"),
    event(None),
]


@pytest.fixture
def table(spark, tmp_path):
    uncompacted_table = Table(
        spark, str(tmp_path / "events"), EVENTS, partition_by="event_time"
    )
    for _ in range(3):
        uncompacted_table.append(events(spark, *BATCH))
    return uncompacted_table


def count_files_per_partition(table):
    return [len(data_files(table.day_folder(day).path)) for day in table.days()]


def test_compaction_is_idempotent_and_skips_open_partitions(spark, table):
    open_partition_files = [
        data_files(table.day_folder(day).path) for day in (RUN_DATE, None)
    ]
    compact_closed_days(table, RUN_DATE, rows_per_file=4)
    files_after_compaction = data_files(table.path)
    assert count_files_per_partition(table) in ([1, 1, 3, 3], [1, 2, 3, 3])
    assert set.union(*open_partition_files) < files_after_compaction
    compact_closed_days(table, RUN_DATE, rows_per_file=4)
    assert data_files(table.path) == files_after_compaction
    table.merge(events(spark, event(), event(user_id=9)))
    assert_rows(table.read(), [*BATCH * 3, event(user_id=9)])


@pytest.mark.parametrize("rename", [1, 3, 5, 6], ids="stopped at rename {}".format)
def test_interrupted_compaction_preserves_existing_and_late_rows(spark, table, rename):
    with inject_failure(Location, "rename", rename):
        compact_closed_days(table, RUN_DATE)
    assert_rows(table.read(), BATCH * 3)
    table.append(events(spark, event("2024-01-14", user_id=9)))
    compact_closed_days(table, RUN_DATE)
    assert_rows(table.read(), [*BATCH * 3, event("2024-01-14", user_id=9)])
    assert count_files_per_partition(table) == [1, 1, 3, 3]


def test_later_loads_do_not_restore_erased_users(spark, warehouse, tmp_path):
    user_rows = [
        event(day, user_id=1, brand=None, price=0.0)
        for day in ("2024-01-13", "2024-01-15")
    ]
    other_rows = [event("2024-01-12", user_id=2), event("2024-01-15", user_id=None)]
    source_df = events(spark, *user_rows, *other_rows)
    run_backfill(source_df, warehouse, RUN_DATE)
    unaffected_files = data_files(warehouse.core.day_folder(date(2024, 1, 12)).path)
    unaffected_files |= data_files(f"{warehouse.root}/revenue_data")

    def assert_erased():
        user_counts_df = (
            warehouse.read_all(TABLES_WITH_USERS).groupBy("user_id").count()
        )
        assert_rows(user_counts_df, [(2, 2), (None, 3)])
        assert list(warehouse.row_counts().values()) == [2, 4, 2, 1, 2]

    users_df = events(spark, *user_rows, event(user_id=None))
    with inject_failure(Table, "replace_days"):
        erase_users(warehouse, users_df)
    users_df.write.parquet(str(tmp_path / "users"))
    main(["erase", "--warehouse", warehouse.root, "--users", str(tmp_path / "users")])
    assert_erased()
    assert unaffected_files < data_files(warehouse.root) and not warehouse.leftovers()

    reopened = Warehouse(spark, warehouse.root)
    run_daily_load(source_df, reopened, RUN_DATE)
    reload_days(source_df, reopened, [date(2024, 1, 13)])
    restate_days(source_df, reopened.core, date(2024, 1, 13), RUN_DATE)
    assert_erased()
    run_staged_backfill(source_df, reopened.staging, reopened, RUN_DATE)
    assert_erased()


def test_erasure_does_not_shuffle_events(spark, warehouse):
    core_df = build_core_rows(events(spark, *make_large_events()))
    warehouse.core.replace(core_df)
    with force_large_data_paths(spark), assert_shuffle_bytes_below(
        spark, BULK_BYTES / 4
    ):
        erase_users(warehouse, core_df.filter("user_id < 10"))
    assert_rows(warehouse.core.read(), core_df.filter("user_id >= 10"))


def test_erasure_handles_user_list_above_broadcast_limit(spark, warehouse):
    core_df = build_core_rows(events(spark, *make_large_events(), event(user_id=None)))
    warehouse.core.replace(core_df)
    with force_large_data_paths(spark), patch(
        "shoptrail.warehouse.clustering.MAX_BROADCAST_KEYS", 5
    ):
        erase_users(warehouse, core_df.filter("user_id < 10"))
    assert_rows(
        warehouse.core.read(), core_df.filter("user_id >= 10 OR user_id IS NULL")
    )
    assert count_files_per_partition(warehouse.core) == [1, 1, 1]
