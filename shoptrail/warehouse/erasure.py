"""Erases users from the warehouse and prevents later loads from reinserting them."""

import uuid
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.times import midnight
from shoptrail.session import run_concurrently
from shoptrail.warehouse.clustering import can_broadcast, limit_scan_partition_size
from shoptrail.warehouse.store import SCHEMAS, Warehouse
from shoptrail.warehouse.table import Table

TABLES_WITH_USERS = [
    name for name, schema in SCHEMAS.items() if "user_id" in schema.names
]


def find_dormant_users(events: DataFrame, since: date) -> DataFrame:
    """Return the users whose latest event is before the start of ``since``."""
    last_activity = events.groupBy("user_id").agg(F.max("event_time").alias("latest"))
    return (
        last_activity.filter(F.col("latest") < midnight(since))
        .select("user_id")
        .dropna()
    )


def erase_users(warehouse: Warehouse, users: DataFrame) -> None:
    """Delete the rows of any number of users from every table with a ``user_id`` column.

    The IDs are recorded first so that all later loads exclude them. Only affected partitions are
    rewritten, in place, leaving no retired copy. Each call also completes any interrupted erasure.
    Folders in ``Warehouse.leftovers`` and the quarantine are not modified.
    """
    warehouse.erased_users.merge(users.select("user_id").dropna())
    erased_ids = warehouse.erased_users.read()
    erased_ids = F.broadcast(erased_ids) if can_broadcast(erased_ids) else erased_ids

    def erase_from_table(table: Table) -> None:
        table.complete_revision()
        rows_to_erase = table.read().join(erased_ids, "user_id", "left_semi")
        if days := table.days_in(rows_to_erase):
            table.revise(
                f"erasure-{uuid.uuid4().hex}", warehouse.admitted, days, clustered=True
            )

    tables = [warehouse.tables[name] for name in TABLES_WITH_USERS]
    with limit_scan_partition_size(warehouse.spark):
        run_concurrently(
            warehouse.spark, [partial(erase_from_table, table) for table in tables]
        )
