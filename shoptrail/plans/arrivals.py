"""Loads a feed incrementally by arrival time, merging late events into their event days."""

from datetime import date, datetime, time

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.datasets.extract import clean_source_rows
from shoptrail.datasets.transforms import build_core_rows
from shoptrail.functions.times import (
    RUN_TIME,
    day_of,
    first_run_date,
    timestamp_literal,
)
from shoptrail.schemas import EVENTS, require_columns
from shoptrail.warehouse.ledger import Ledger
from shoptrail.warehouse.table import LOAD_COLUMN, Table


class ArrivalTimeLoader:
    """Daily incremental loader that merges events received since the last run into a core table."""

    def __init__(self, feed: DataFrame, core_table: Table, run_time: time = RUN_TIME):
        require_columns(feed, ["received_at", *EVENTS.names])
        self._feed = feed.select("received_at", *EVENTS.names)
        self._core = core_table
        self._run_time = run_time
        self._runs = Ledger(core_table.folder / "_arrival_runs")

    def _read_up_to(self) -> datetime | None:
        runs = self._runs.steps()
        return (
            datetime.fromisoformat(self._runs.facts(runs[-1])["read_up_to"])
            if runs
            else None
        )

    def _unread(self) -> DataFrame:
        watermark = self._read_up_to()
        return (
            self._feed.filter(F.col("received_at") > timestamp_literal(watermark))
            if watermark
            else self._feed
        )

    def run(self, run_date: date, event_days: list[date] | None = None) -> None:
        """Load the events received up to this run's start time. Repeating a run is a no-op.

        The watermark is saved after the merge, so a failure in between only repeats the merge.
        """
        cutoff = datetime.combine(run_date, self._run_time)
        watermark = self._read_up_to()
        if watermark and watermark.date() >= run_date:
            return
        batch_df = self._unread().filter(
            F.col("received_at") <= timestamp_literal(cutoff)
        )
        self._core.merge(
            build_core_rows(clean_source_rows(batch_df)),
            event_days,
            load_id=run_date.isoformat(),
        )
        self._runs.record(run_date.isoformat(), read_up_to=cutoff)

    def catch_up(self) -> None:
        """Execute every run that has unprocessed events, in date order."""
        pending_runs_df = (
            self._unread()
            .groupBy(first_run_date(F.col("received_at"), self._run_time))
            .agg(F.collect_set(day_of()))
        )
        for run_date, event_days in sorted(pending_runs_df.collect()):
            self.run(run_date, event_days)

    def report(self) -> DataFrame:
        """Return the added and cumulative row counts per run and event day."""
        cumulative_window = Window.partitionBy("event_day").orderBy("run_date")
        run_date = F.col(LOAD_COLUMN).try_cast("date").alias("run_date")
        return (
            self._core.read_with_load()
            .groupBy(run_date, day_of().alias("event_day"))
            .agg(F.count("*").alias("rows_added"))
            .withColumn("rows_total", F.sum("rows_added").over(cumulative_window))
            .filter("run_date IS NOT NULL")
        )
