"""Staging area for data that has been extracted but not yet published."""

from collections.abc import Collection
from datetime import date
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from shoptrail.files import Location, OwnFolder
from shoptrail.schemas import EVENTS
from shoptrail.sources.parquet import EVENT_CODEC, read_parquet, write_parquet
from shoptrail.warehouse.table import Day, Table

HISTORY_PREFIX = "h_"
EXTRACT = "extracted_data"
_COMPLETE = "_COMPLETE"
_PUBLISHED = "_PUBLISHED"
_EXPIRED = "_EXPIRED"


class IncompleteDataset(RuntimeError):
    """A staged dataset was only partially written."""


def _ensure_marker(folder: Location, marker: str) -> None:
    if not (folder / marker).exists():
        (folder / marker).create()


class Staging:
    """A folder of staged Parquet datasets, either unpartitioned or partitioned by run date."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = Location(spark, root)

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a dataset and return the written data."""
        staged = write_parquet(df, (self.root / name).path, EVENT_CODEC)
        _ensure_marker(self.root / name, _COMPLETE)
        return staged

    def holds(self, name: str) -> bool:
        """Return whether a dataset was fully written."""
        return (self.root / name / _COMPLETE).exists()

    def read(self, name: str) -> DataFrame | None:
        """Read a dataset, or return None if it is missing. Raise if incomplete or unreadable."""
        folder = self.root / name
        if not folder.exists():
            return None
        if not self.holds(name):
            raise IncompleteDataset(folder.path)
        return read_parquet(self.spark, folder.path)

    def workspace(self, name: str) -> "Staging":
        """Return a job's dedicated staging area, reusing one from an interrupted run if present."""
        folders = (self.root / f"{name}-{number}" for number in count(1))
        folder = next(folder for folder in folders if not (folder / _EXPIRED).exists())
        staging = Staging(self.spark, folder.path)
        if not folder.exists():
            staging.root = OwnFolder(self.spark, folder.path)
        return staging

    def clear(self) -> None:
        """Delete the workspace if this run created it; otherwise mark it as expired."""
        if isinstance(self.root, OwnFolder):
            self.root.remove()
        else:
            _ensure_marker(self.root, _EXPIRED)

    def expired_folders(self) -> list[str]:
        """Return the paths of the workspaces and batches marked as expired."""
        datasets = [self.root / name for name in self.root.names()]
        batches = [
            dataset / name
            for dataset in datasets
            for name in dataset.names()
            if name.startswith("batch_date=")
        ]
        return [
            folder.path for folder in datasets + batches if (folder / _EXPIRED).exists()
        ]

    def batches(self, name: str = EXTRACT, schema: StructType = EVENTS) -> "Batches":
        """Return the named dataset, partitioned by run date."""
        return Batches(self.spark, (self.root / name).path, schema)


class _BatchTable(Table):
    def check(self, days: Collection[Day] | None = None) -> None:
        """Skip schema validation: batches are never merged, so source schema drift is allowed."""


class Batches:
    """A staged dataset partitioned by ``batch_date``, the date of the run that staged the batch."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        batch_schema = StructType([*schema, StructField("batch_date", DateType())])
        self._table = _BatchTable(spark, path, batch_schema, partition_by="batch_date")
        self._own: dict[date, OwnFolder] = {}

    def dates(self) -> list[date]:
        """Return the dates of all complete, unexpired batches."""
        return [day for day in self._table.days() if self.holds(day)]

    def holds(self, batch_date: date) -> bool:
        """Return whether the batch is complete and has not expired."""
        folder = self._table.day_folder(batch_date)
        return (folder / _COMPLETE).exists() and not (folder / _EXPIRED).exists()

    def awaits_publication(self, batch_date: date) -> bool:
        """Return whether the batch is staged but not yet published."""
        published_marker = self._table.day_folder(batch_date) / _PUBLISHED
        return self.holds(batch_date) and not published_marker.exists()

    def mark_published(self, batch_date: date) -> None:
        """Mark the batch as published to all tables, so that a later run re-reads the source."""
        _ensure_marker(self._table.day_folder(batch_date), _PUBLISHED)

    def read(self, batch_date: date | None = None) -> DataFrame:
        """Read all batches, or scan only the given one. A missing batch returns no rows."""
        if batch_date is None:
            return self._table.read(self.dates())
        return self._table.read([batch_date] if self.holds(batch_date) else [])

    def write(self, df: DataFrame, batch_date: date) -> None:
        """Overwrite one batch, leaving the others unchanged. Do nothing if ``df`` is empty."""
        if not df.isEmpty():
            self._replace(df.withColumn("batch_date", F.lit(batch_date)), [batch_date])

    def write_dated(self, df: DataFrame) -> None:
        """Overwrite every batch whose date appears in the ``batch_date`` column of ``df``."""
        self._replace(df, self._table.days_in(df))

    def _replace(self, df: DataFrame, dates: list[date]) -> None:
        folders = {day: self._table.day_folder(day) for day in dates}
        for day, folder in folders.items():
            if not folder.exists():
                self._own[day] = OwnFolder(folder.spark, folder.path)
        self._table.replace_days(df, clustered=len(dates) == 1)
        for folder in folders.values():
            (folder / _COMPLETE).create()

    def expire(self, run_date: date, days_old: int) -> list[date]:
        """Expire the batches that are at least ``days_old`` days old, and return their dates.

        Batch folders created by this instance are deleted. Those from earlier runs, complete or
        not, are marked as expired, which hides them from readers. Deleting them is left to the
        store's owner; ``Staging.expired_folders`` lists them.
        """
        eligible = [
            day
            for day in self._table.days()
            if day and (run_date - day).days >= days_old
        ]
        to_expire = [
            day
            for day in eligible
            if not (self._table.day_folder(day) / _EXPIRED).exists()
        ]
        for day in to_expire:
            if day in self._own:
                self._own.pop(day).remove()
            else:
                (self._table.day_folder(day) / _EXPIRED).create()
        return to_expire
