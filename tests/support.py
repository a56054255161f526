"""Test data builders and assertion helpers."""

import itertools
import math
import os
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from random import Random
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.operators.rows import literal_rows
from shoptrail.schemas import EVENTS
from shoptrail.session import override_settings

TABLES = (
    "events_history",
    "events_live",
    "events_feed",
    "warehouse_core",
    "staged_lines",
    "warehouse_lines",
    "cache_objects",
)

BULK_BYTES = 400_000

_COMPLETE_EVENT = {
    "event_type": "view",
    "product_id": 1,
    "category_id": 11_000_000_000_000_001,
    "category_code": "kitchen.cookware.pans",
    "brand": "acme",
    "price": 10.0,
    "user_id": 1,
    "user_session": "s1",
}


def data_dir(scale: str) -> str:
    """Return the sample data directory for the given scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample data", pytrace=False
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def at(text: str) -> datetime:
    """Parse an ISO 8601 timestamp."""
    return datetime.fromisoformat(text)


def event(time: str | datetime | None = "2024-01-15 12:00", **changes) -> tuple:
    """Build an event row from default values, overriding the given columns."""
    values = (
        {"event_time": at(time) if isinstance(time, str) else time}
        | _COMPLETE_EVENT
        | changes
    )
    assert list(values) == EVENTS.names
    return tuple(values.values())


def events(spark: SparkSession, *rows: tuple) -> DataFrame:
    """Create a DataFrame from event rows."""
    return literal_rows(spark, EVENTS, rows)


def replicate_for_users(df: DataFrame, num_users: int) -> DataFrame:
    """Replicate each row for user IDs 1 through ``num_users``."""
    return df.withColumn(
        "user_id", F.explode(F.sequence(F.lit(1).cast("long"), F.lit(num_users)))
    )


def data_files(folder: str | Path) -> set[Path]:
    """Return the part files under a directory. File names change on every rewrite."""
    return set(Path(folder).rglob("part-*"))


def _get_task_metric(spark: SparkSession, name: str) -> int:
    metrics = spark._jsc.sc().env().metricsSystem().getSourcesByName("executor").head()
    return metrics.metricRegistry().counter(name).getCount()


def get_shuffle_records_written(spark: SparkSession) -> int:
    """Return the cumulative number of shuffle records written in a local session."""
    return _get_task_metric(spark, "shuffleRecordsWritten")


def get_input_records_read(spark: SparkSession) -> int:
    """Return the cumulative number of records read from storage in a local session."""
    return _get_task_metric(spark, "recordsRead")


@contextmanager
def assert_shuffle_bytes_below(spark: SparkSession, limit: float) -> Iterator[None]:
    """Assert that the block writes fewer than ``limit`` shuffle bytes."""
    bytes_before = _get_task_metric(spark, "shuffleBytesWritten")
    yield
    bytes_written = _get_task_metric(spark, "shuffleBytesWritten") - bytes_before
    assert (
        bytes_written < limit
    ), f"{bytes_written} bytes were shuffled, not under {limit}"


def make_large_events() -> list[tuple]:
    """Build events for 100 users over two days. Their random session IDs total ``BULK_BYTES``."""
    randbytes = Random(0).randbytes
    return [
        event(
            f"2024-01-1{n % 2} 08:00",
            user_id=n,
            user_session=randbytes(BULK_BYTES // 200).hex(),
        )
        for n in range(100)
    ]


def connect_duckdb(folder: str):
    """Open a DuckDB connection with the tables in ``folder`` registered as views."""
    # Stream callbacks keep this module alive until exit, which DuckDB would report as a leak.
    import duckdb

    connection = duckdb.connect()
    for table in TABLES:
        path = Path(folder) / f"{table}.parquet"
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {table} AS FROM '{files}'")
    return connection


def _row_sort_key(row: tuple) -> tuple:
    """Build a sort key with non-float values first, so rounding errors cannot misalign rows."""
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [
        f"{value + 0.0:.9e}" for value in row if isinstance(value, float)
    ]


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected


def assert_rows(actual: DataFrame | Iterable, expected: DataFrame | Iterable) -> None:
    """Assert that the rows are equal within floating-point tolerance, ignoring row order."""
    sides = [
        side.collect() if isinstance(side, DataFrame) else side
        for side in (actual, expected)
    ]
    actual_rows, expected_rows = (
        sorted(map(tuple, side), key=_row_sort_key) for side in sides
    )
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"{left} != {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, not {len(expected_rows)}"


def _get_column_types(table) -> dict[str, str]:
    """Map column names to types, ignoring integer widths because DuckDB infers its own."""
    types = map(str, table.types)
    return {
        name: "INT" if "INT" in dtype else dtype
        for name, dtype in zip(table.columns, types)
    }


def assert_matches_sql(actual: DataFrame, query: str, folder: str) -> None:
    """Assert that a DataFrame matches a DuckDB query's rows, column names and types."""
    connection = connect_duckdb(folder)
    connection.register("actual", actual.toArrow())
    connection.execute(f"CREATE TABLE expected AS {query}")
    assert _get_column_types(connection.table("actual")) == _get_column_types(
        connection.table("expected")
    )
    columns = ", ".join(f'"{name}"' for name in actual.columns)

    def except_all(left: str, right: str) -> list[tuple]:
        diff_sql = (
            f"SELECT {columns} FROM {left} EXCEPT ALL SELECT {columns} FROM {right}"
        )
        return connection.sql(diff_sql).fetchall()

    assert_rows(except_all("actual", "expected"), except_all("expected", "actual"))


class SimulatedFailure(Exception):
    """Raised to simulate a job crash."""


@contextmanager
def inject_failure(owner: type, method: str, call: int = 1) -> Iterator[None]:
    """Fail the nth call to a method before it executes, and assert that the error propagates."""
    original = getattr(owner, method)
    call_counter = itertools.count(1)

    def fail_on_nth_call(*args, **kwargs):
        if next(call_counter) == call:
            raise SimulatedFailure("stopped on purpose")
        return original(*args, **kwargs)

    with patch.object(owner, method, fail_on_nth_call), pytest.raises(
        Exception, match="on purpose"
    ):
        yield


@contextmanager
def force_large_data_paths(spark: SparkSession) -> Iterator[None]:
    """Force large-data code paths: disable auto-broadcast and lower the skew and size thresholds."""
    with (
        override_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}),
        patch("shoptrail.operators.skew.HOT_KEY_ROWS", 8),
        patch("shoptrail.warehouse.table.LARGE_TARGET_BYTES", 0),
    ):
        yield
