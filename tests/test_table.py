"""Tests for table writes, partition isolation and failure recovery."""

import math
from datetime import date
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from shoptrail.files import Location, OwnFolder
from shoptrail.schemas import EVENTS, SchemaMismatch
from shoptrail.warehouse.ledger import Ledger
from shoptrail.warehouse.repair import RepairValidationError, deduplicate_table
from shoptrail.warehouse.table import Table
from tests.support import assert_rows, data_files, event, events, inject_failure

MONDAY = date(2024, 1, 15)
TUESDAY = date(2024, 1, 16)
ON_MONDAY = event("2024-01-15 10:00")
ON_TUESDAY = event("2024-01-16 10:00")
TIMELESS = event(None)
EVENT_WITH_MISSING_VALUES = event(brand=None, price=math.nan)


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "events"), EVENTS, partition_by="event_time")


def increment_price(rows):
    return rows.withColumn("price", F.col("price") + 1)


def test_missing_table_reads_as_empty_with_schema(table):
    assert table.read().schema == EVENTS
    assert table.read().isEmpty() and not table.exists()


def test_merge_creates_table_from_distinct_rows(spark, table):
    table.merge(events(spark, ON_MONDAY, ON_MONDAY, TIMELESS))
    assert_rows(table.read(), [ON_MONDAY, TIMELESS])


@pytest.mark.parametrize(
    "large_target_bytes", [0, 1 << 30], ids=["prefiltered", "plain"]
)
def test_merge_keeps_existing_duplicates_and_inserts_new_rows_once(
    spark, table, large_target_bytes
):
    existing_rows = [
        ON_MONDAY,
        ON_MONDAY,
        EVENT_WITH_MISSING_VALUES,
        TIMELESS,
        event(price=-0.0),
    ]
    table.replace(events(spark, *existing_rows))
    batch_df = events(
        spark,
        EVENT_WITH_MISSING_VALUES,
        TIMELESS,
        event(price=0.0),
        ON_TUESDAY,
        ON_TUESDAY,
    )
    with patch("shoptrail.warehouse.table.LARGE_TARGET_BYTES", large_target_bytes):
        for _ in range(2):
            table.merge(batch_df.select(*reversed(batch_df.columns)), load_id="first")
    assert_rows(table.read(), [*existing_rows, ON_TUESDAY])
    assert_rows(table.added_by("first"), [ON_TUESDAY])


def test_uncommitted_output_from_killed_merge_is_ignored(spark, table):
    uncommitted_path = f"{table.path}/_temporary/0/task_202401160911_0001_m_000000/event_day=2024-01-15"
    events(spark, ON_MONDAY).write.parquet(uncommitted_path)
    table.merge(events(spark, ON_MONDAY))
    assert_rows(table.read(), [ON_MONDAY])


def test_merge_does_not_read_other_partitions(spark, table):
    table.replace(events(spark, ON_MONDAY, ON_TUESDAY))
    for file in data_files(table.day_folder(MONDAY).path):
        file.write_text("made-up damage that would fail any read")
    table.merge(events(spark, ON_TUESDAY))
    assert_rows(table.read([TUESDAY]), [ON_TUESDAY])


def test_source_or_target_schema_mismatch_fails_before_writing(spark, table, tmp_path):
    source_df = events(spark, ON_MONDAY)
    with pytest.raises(SchemaMismatch):
        table.merge(source_df.drop("brand"))
    assert not table.exists()

    source_df.drop("brand").write.parquet(
        str(tmp_path / "narrow" / "event_day=2024-01-01")
    )
    source_df.write.parquet(str(tmp_path / "flat"))
    files_before = data_files(tmp_path)
    for name in ("narrow", "flat"):
        with pytest.raises(SchemaMismatch):
            Table(spark, str(tmp_path / name), EVENTS, "event_time").merge(source_df)
    assert data_files(tmp_path) == files_before


def test_replace_days_overwrites_or_clears_only_specified_partitions(spark, table):
    table.replace(events(spark, ON_MONDAY, ON_TUESDAY, TIMELESS))
    null_partition_files = data_files(table.day_folder(None).path)
    table.replace_days(events(spark, EVENT_WITH_MISSING_VALUES), [MONDAY, TUESDAY])
    assert_rows(table.read(), [EVENT_WITH_MISSING_VALUES, TIMELESS])
    assert null_partition_files == data_files(table.day_folder(None).path)


@pytest.mark.parametrize(
    "stop",
    [(Location, "create"), (Table, "replace_days"), (Ledger, "record")],
    ids=lambda s: s[1],
)
def test_revision_applies_exactly_once_after_failure(spark, table, stop):
    table.replace(events(spark, ON_MONDAY, ON_TUESDAY))
    with inject_failure(*stop):
        table.revise("rise", increment_price, [MONDAY])
    for _ in range(2):
        table.revise("rise", increment_price, [MONDAY])
    assert_rows(table.read(), [event("2024-01-15 10:00", price=11.0), ON_TUESDAY])


def test_pending_revision_completes_before_next_revision(spark, table):
    table.replace(events(spark, event()))
    with inject_failure(Table, "replace_days"):
        table.revise("first", increment_price, [MONDAY])
    table.revise("second", increment_price)
    table.revise("first", increment_price, [MONDAY])
    assert_rows(table.read(), [event(price=12.0)])


def test_repair_deduplicates_and_writes_one_file_per_partition(spark, table):
    for _ in range(3):
        table.append(events(spark, EVENT_WITH_MISSING_VALUES, TIMELESS))
    table.append(events(spark, ON_MONDAY))
    assert_rows(
        deduplicate_table(table),
        [(*EVENT_WITH_MISSING_VALUES, 2), (*TIMELESS, 2), (*ON_MONDAY, 0)],
    )
    assert_rows(table.read(), [EVENT_WITH_MISSING_VALUES, TIMELESS, ON_MONDAY])
    assert len(data_files(table.path)) == 2


@pytest.mark.parametrize(("rename", "copies"), [(1, 2), (2, 2), (3, 1)])
def test_interrupted_repair_leaves_old_or_new_table(spark, table, rename, copies):
    table.replace(events(spark, ON_MONDAY, ON_MONDAY))
    with inject_failure(Location, "rename", rename):
        deduplicate_table(table)
    assert_rows(table.read(), [ON_MONDAY] * copies)
    deduplicate_table(table)
    assert_rows(table.read(), [ON_MONDAY])


def test_repair_that_loses_rows_is_not_committed(spark, table):
    table.replace(events(spark, ON_MONDAY, ON_TUESDAY))
    replace = Table.replace
    lossy_patch = patch.object(
        Table, "replace", lambda self, rows: replace(self, rows.limit(1))
    )
    with lossy_patch, pytest.raises(RepairValidationError):
        deduplicate_table(table)
    assert_rows(table.read(), [ON_MONDAY, ON_TUESDAY])


def test_own_folder_rejects_existing_directory(spark, tmp_path):
    with pytest.raises(FileExistsError):
        OwnFolder(spark, str(tmp_path))
