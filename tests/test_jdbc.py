"""Tests for the JDBC reader against an embedded Derby database."""

import uuid
from datetime import date

import pytest

from shoptrail.cli import main
from tests.support import event

COLUMNS_DDL = """
    "user_session" VARCHAR(99), "user_id" INTEGER, "price" DECIMAL(9, 2), "brand" VARCHAR(99),
    "category_code" VARCHAR(99), "category_id" BIGINT, "product_id" BIGINT,
    "event_type" VARCHAR(99), "event_time" TIMESTAMP
"""
YESTERDAY_EVENTS = [
    event("2024-01-15 00:00", brand=""),
    event("2024-01-15 00:00", brand=""),
    event("2024-01-15 23:59:59.999999", brand=" Ünï ", price=None),
    *[event(f"2024-01-15 08:{minute:02d}:{minute:02d}") for minute in range(25)],
    *[event("2024-01-15 09:00", user_id=user) for user in range(-15, 15)],
]
OTHER_EVENTS = [
    event("2024-01-14 23:59:59.999999"),
    event("2024-01-16 00:00"),
    event("2024-03-10 02:30"),
    *[event(None, user_id=user or None) for user in range(20)],
]


@pytest.fixture(scope="module")
def url(spark):
    java = spark._jvm.java
    java.lang.System.setProperty(
        "derby.stream.error.method", "java.io.Writer.nullWriter"
    )
    jdbc_url = f"jdbc:derby:memory:{uuid.uuid4().hex}"
    connection = java.sql.DriverManager.getConnection(f"{jdbc_url};create=true")
    connection.createStatement().execute(f"CREATE TABLE events ({COLUMNS_DDL})")
    connection.createStatement().execute(
        f"CREATE TABLE wider ({COLUMNS_DDL}, channel INTEGER)"
    )
    insert = connection.prepareStatement(
        "INSERT INTO events VALUES (?, ?, ?, ?, ?, ?, ?, ?, ?)"
    )
    for row in YESTERDAY_EVENTS + OTHER_EVENTS:
        for param_index, value in enumerate(reversed(row), 1):
            insert.setString(param_index, None if value is None else str(value))
        insert.execute()
    connection.close()
    return jdbc_url


@pytest.fixture
def jvm_in_tokyo(spark):
    timezone_cls = spark._jvm.java.util.TimeZone
    original_timezone = timezone_cls.getDefault()
    timezone_cls.setDefault(timezone_cls.getTimeZone("Asia/Tokyo"))
    yield
    timezone_cls.setDefault(original_timezone)


def test_daily_command_loads_from_jdbc_source(url, warehouse):
    source_options = ["--source", url, "--source-table", "events"]
    main(
        [
            "daily",
            *source_options,
            "--warehouse",
            warehouse.root,
            "--run-date",
            "2024-01-16",
        ]
    )
    assert warehouse.core.read().count() == len(set(YESTERDAY_EVENTS))
