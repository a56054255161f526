"""Repairs a table that contains duplicate rows from repeated appends."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.operators.rows import count_rows_by_side
from shoptrail.session import materialize
from shoptrail.warehouse.table import Table

log = logging.getLogger(__name__)


class RepairValidationError(RuntimeError):
    """The rewritten table does not contain each row of the original exactly once."""


def deduplicate_table(table: Table) -> DataFrame:
    """Rewrite a table without duplicates and return its rows with a ``copies_removed`` count.

    The new table is built alongside the original and validated row by row before the swap, so an
    interruption always leaves one complete table. The original is kept as a backup.
    """
    table.check()
    repaired = table.successor()
    repaired.replace(table.read().distinct())
    audit = materialize(
        count_rows_by_side(old_copies=table.read(), new_copies=repaired.read())
    )
    if not audit.filter("new_copies <> 1 OR old_copies = 0").isEmpty():
        raise RepairValidationError(
            f"{repaired.path} does not match {table.path}, which stays in place"
        )
    log.info("the table as it was is kept in %s", table.switch_to_successor().path)
    return audit.select(
        *table.schema.names, (F.col("old_copies") - 1).alias("copies_removed")
    )
