"""Resumable extract of historical events in weekly batches."""

from collections import Counter
from datetime import date, datetime, time
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.types import DateType, IntegerType, LongType, StructType

from shoptrail.datasets.extract import deduplicate_events
from shoptrail.files import Location
from shoptrail.functions.times import DAY, days_between, week_of
from shoptrail.schemas import EVENTS, schema_of
from shoptrail.session import materialize, scratch_scope
from shoptrail.sources.events import Source, as_daily_source
from shoptrail.sources.jdbc import EventDatabase
from shoptrail.warehouse.clustering import deduplicate_by_time
from shoptrail.warehouse.ledger import Ledger
from shoptrail.warehouse.store import ProgressCallback, log_step
from shoptrail.warehouse.table import Table

WEEKS_PER_STEP = 8

_STAGED_SCHEMA = StructType([*EVENTS, *schema_of(week_start=DateType())])
_LEDGER_SCHEMA = schema_of(
    week_start=DateType(), source_rows=LongType(), attempt=IntegerType()
)


class WeeklyExtract:
    """A single attempt to stage historical events, resuming from any persisted state."""

    def __init__(self, source: Source, path: str, run_date: date):
        self._source = as_daily_source(source).up_to(
            datetime.combine(run_date - DAY, time.min)
        )
        spark = self._source.spark
        self._plan = Ledger(Location(spark, path) / "plan")
        self.staged = Table(
            spark, f"{path}/events", _STAGED_SCHEMA, partition_by="week_start"
        )
        self._finished = Ledger(Location(spark, path) / "finished_weeks")
        attempts = Ledger(Location(spark, path) / "attempts")
        prior_attempts = attempts.steps()
        if (
            prior_attempts
            and attempts.facts(prior_attempts[0])["run_date"] != run_date.isoformat()
        ):
            raise ValueError(f"{path} holds the extract of another run date")
        self.attempt = len(prior_attempts) + 1
        attempts.record(f"{self.attempt:04d}", run_date=run_date)

    def pending(self) -> list[tuple[date, int]]:
        """Return the start date (Monday) and source row count of each pending week, oldest first.

        Row counts are persisted on the first attempt, so retries never rescan completed weeks.
        """
        if "weeks" not in self._plan:
            weeks = Counter()
            for day, row_count in self._source.day_counts().items():
                weeks[str(day - day.weekday() * DAY)] += row_count
            self._plan.record("weeks", **weeks)
        weeks, completed = self._plan.facts("weeks").items(), set(
            self._finished.steps()
        )
        return sorted(
            (date.fromisoformat(week), n) for week, n in weeks if week not in completed
        )

    def write(self, weeks: list[tuple[date, int]]) -> None:
        """Deduplicate and stage events for the given weeks, overwriting their partitions."""
        days = [
            day for monday, _ in weeks for day in days_between(monday, monday + 6 * DAY)
        ]
        deduplicate = partial(
            deduplicate_by_time, row_count=sum(count for _, count in weeks)
        )
        with scratch_scope(self._source.spark):
            source_df = self._source.read_on(days)
            if isinstance(self._source, EventDatabase):
                # Materialize so that sampling does not query the database a second time.
                source_df = materialize(source_df)
            events_df = deduplicate_events(source_df, deduplicate)
            self.staged.replace_days(
                events_df.withColumn("week_start", week_of()), clustered=True
            )

    def finish(self, weeks: list[tuple[date, int]]) -> None:
        """Stage the given weeks, then mark them complete so later attempts skip them."""
        self.write(weeks)
        for monday, row_count in weeks:
            self._finished.record(
                monday.isoformat(),
                week_start=monday,
                source_rows=row_count,
                attempt=self.attempt,
            )

    def run(
        self,
        weeks_per_step: int = WEEKS_PER_STEP,
        progress: ProgressCallback = log_step,
    ) -> None:
        """Stage all pending weeks. Each step is one Spark job; a failure loses at most one step."""
        weeks = self.pending()
        for start in range(0, len(weeks), weeks_per_step):
            self.finish(weeks[start : start + weeks_per_step])
            progress("staged weeks")

    def report(self) -> DataFrame:
        """Return source and staged row counts and the attempt number for each completed week."""
        staged_counts_df = self.staged.daily_counts().withColumnRenamed(
            "row_count", "staged_rows"
        )
        return (
            self._finished.read(_LEDGER_SCHEMA)
            .join(staged_counts_df, "week_start", "left")
            .select("week_start", "source_rows", "staged_rows", "attempt")
        )
