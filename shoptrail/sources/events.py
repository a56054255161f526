"""A common interface for reading events by day from a DataFrame or a database."""

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.datasets.extract import in_date_range
from shoptrail.functions.faults import any_of
from shoptrail.functions.times import day_of, day_ranges, timestamp_literal
from shoptrail.schemas import EVENTS, conform_to_schema
from shoptrail.sources.jdbc import EventDatabase

Source = DataFrame | EventDatabase


@dataclass(frozen=True)
class EventFrame:
    """Adapter that exposes a DataFrame of events through the ``EventDatabase`` interface."""

    rows: DataFrame

    @property
    def spark(self) -> SparkSession:
        """The SparkSession of the underlying DataFrame."""
        return self.rows.sparkSession

    def up_to(self, cutoff: datetime) -> "EventFrame":
        """Return a source limited to events at or before ``cutoff``."""
        return EventFrame(
            self.rows.filter(F.col("event_time") <= timestamp_literal(cutoff))
        )

    def day_counts(self) -> dict[date, int]:
        """Return the row count for each day."""
        return dict(
            self.rows.filter("event_time IS NOT NULL")
            .groupBy(day_of())
            .count()
            .collect()
        )

    def read_on(self, days: Collection[date]) -> DataFrame:
        """Return the rows for the given days."""
        return self.rows.filter(
            any_of([in_date_range(*bounds) for bounds in day_ranges(days)])
        )


def as_daily_source(source: Source) -> EventFrame | EventDatabase:
    """Adapt a source for reading by day. A DataFrame must conform to the ``EVENTS`` schema."""
    return (
        EventFrame(conform_to_schema(source, EVENTS))
        if isinstance(source, DataFrame)
        else source
    )
