"""Compacts the small files that streaming leaves in a table's closed day partitions."""

import math
import uuid
from datetime import date

from pyspark.sql import functions as F

from shoptrail.functions.text import quote_identifier
from shoptrail.functions.times import day_of
from shoptrail.warehouse.ledger import Ledger
from shoptrail.warehouse.store import ProgressCallback, log_step
from shoptrail.warehouse.table import Table

ROWS_PER_FILE = 5_000_000


def _commit_compacted_days(table: Table, staged: Table) -> None:
    """Swap in fully staged partitions, skipping any that changed since compaction started."""
    ledger = Ledger(staged.folder / "_made_from")
    for step in ledger.steps():
        source_versions = ledger.facts(step)
        current = table.day_files(staged.days())
        table.switch_days_to(
            staged,
            [
                day
                for day in current
                if current[day].version == source_versions[str(day)]
            ],
        )


def compact_closed_days(
    table: Table,
    run_date: date,
    rows_per_file: int = ROWS_PER_FILE,
    progress: ProgressCallback = log_step,
) -> None:
    """Compact each partition before ``run_date`` into files of about ``rows_per_file`` rows.

    The data is unchanged, and partitions that are already compact are not read. New files are
    staged in a sibling table and swapped in one partition at a time; the old ones are retained as
    retired files. Output from an interrupted run is committed first. Compacted rows can no longer
    be traced to the load that wrote them.
    """
    staged = table.sibling("compacted")
    table.complete_revision()
    _commit_compacted_days(table, staged)
    day_stats = table.day_files([day for day in table.days() if day and day < run_date])
    target_files = {
        day: math.ceil(stats.rows / rows_per_file) for day, stats in day_stats.items()
    }
    if not (
        days := [day for day in day_stats if day_stats[day].files > target_files[day]]
    ):
        return

    table.check(days)
    day = day_of(table.partition_by)
    file_counts = F.create_map(
        *[F.lit(value) for d in days for value in (d, target_files[d])]
    )
    bucket = F.pmod(
        F.xxhash64(*map(quote_identifier, table.schema.names)), file_counts[day]
    )
    num_partitions = sum(target_files[d] for d in days)
    staged.replace(
        table.read(days).repartition(num_partitions, day, bucket), clustered=True
    )
    source_versions = {str(d): day_stats[d].version for d in days}
    Ledger(staged.folder / "_made_from").record(uuid.uuid4().hex, **source_versions)
    progress("wrote the compacted days")
    _commit_compacted_days(table, staged)
