"""Backfills or restates whole days, in a single core table or across a warehouse."""

from datetime import date

from pyspark.sql import DataFrame

from shoptrail.datasets.extract import clean_source_rows
from shoptrail.datasets.transforms import EVENT_TRANSFORMS, build_core_rows
from shoptrail.functions.times import days_between
from shoptrail.session import materialize, temporary_folder
from shoptrail.sources.events import Source, as_daily_source
from shoptrail.warehouse.store import Warehouse
from shoptrail.warehouse.table import Table


def _read_days(source: Source, days: list[date]) -> DataFrame:
    return clean_source_rows(as_daily_source(source).read_on(days))


def find_missed_days(source: Source, core_table: Table) -> list[date]:
    """Return days with source events but no table rows. Partially loaded days are excluded."""
    source_counts = as_daily_source(source).day_counts()
    core_table.check(source_counts)
    return sorted(set(source_counts) - set(core_table.day_files(source_counts)))


def load_missed_days(source: Source, core_table: Table) -> list[date]:
    """Append the missed days to a core table and return their dates.

    Each day is added as a complete partition directory, so an interruption cannot leave a
    partially written day that appears loaded.
    """
    if missed_days := find_missed_days(source, core_table):
        core_table.replace_days(
            build_core_rows(_read_days(source, missed_days)).distinct()
        )
    return missed_days


def restate_days(
    source: Source, core_table: Table, start_date: date, end_date: date
) -> None:
    """Overwrite a date range in a core table with the current source data."""
    days = days_between(start_date, end_date)
    core_table.replace_days(build_core_rows(_read_days(source, days)).distinct(), days)


def reload_days(source: Source, warehouse: Warehouse, days: list[date]) -> None:
    """Restate the given days in every warehouse table from a single read of the source.

    As in a backfill, date-partitioned tables get one row per event. The free products table has no
    timestamp, so it is insert-only. The core table is written last of the four, so a missed day is
    still detected as missed until the other tables have been loaded.
    """
    with temporary_folder(warehouse.spark, "extract") as staging_dir:
        events_df = materialize(_read_days(source, days).distinct(), staging_dir)
        for name, transform in reversed(EVENT_TRANSFORMS.items()):
            table, df = warehouse.tables[name], transform(events_df)
            table.complete_revision()
            if table.partition_by:
                table.replace_days(df, days)
            else:
                table.merge(df)
    warehouse.refresh_ml_data()
