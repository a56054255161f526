"""Filter and deduplicate source rows. The run date is passed in, never read from the system clock.

Filters compare raw source columns with literals to allow Parquet predicate pushdown. JDBC sources
apply the time range when querying the database; see ``sources.jdbc``.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shoptrail.functions.times import DAY, midnight
from shoptrail.operators.rows import Deduplicator, deduplicate_rows, blanks_to_null
from shoptrail.schemas import EVENTS, conform_to_schema


def in_date_range(start_date: date, end_date: date) -> Column:
    """Return a predicate for events from ``start_date`` through ``end_date``, inclusive."""
    return (F.col("event_time") >= midnight(start_date)) & (
        F.col("event_time") < midnight(end_date + DAY)
    )


def before_day(day: date) -> Column:
    """Return a predicate for events before the start of ``day``."""
    return F.col("event_time") < midnight(day)


def filter_backfill_window(source: DataFrame, run_date: date) -> DataFrame:
    """Keep rows up to and including 00:00 on the day before ``run_date``."""
    return source.filter(F.col("event_time") <= midnight(run_date - DAY))


def filter_daily_window(source: DataFrame, run_date: date) -> DataFrame:
    """Keep rows from the day before ``run_date``. Consecutive runs have no gaps or overlaps."""
    return source.filter(in_date_range(run_date - DAY, run_date - DAY))


def clean_source_rows(source: DataFrame) -> DataFrame:
    """Drop rows with a null ``event_time`` and convert blank strings to null, keeping duplicates."""
    return blanks_to_null(source.filter("event_time IS NOT NULL"))


def deduplicate_events(
    source: DataFrame, distinct: Deduplicator = deduplicate_rows
) -> DataFrame:
    """Drop rows with a null ``event_time``, convert blank strings to null and deduplicate."""
    return distinct(clean_source_rows(source))


def extract_history(
    source: DataFrame,
    run_date: date,
    schema: StructType = EVENTS,
    distinct: Deduplicator = deduplicate_rows,
) -> DataFrame:
    """Conform the source to ``schema`` and return deduplicated events in the backfill window."""
    return deduplicate_events(
        filter_backfill_window(conform_to_schema(source, schema), run_date), distinct
    )


def extract_day(
    source: DataFrame, run_date: date, schema: StructType = EVENTS
) -> DataFrame:
    """Conform the source to ``schema`` and return deduplicated events in the daily window."""
    return deduplicate_events(
        filter_daily_window(conform_to_schema(source, schema), run_date)
    )
