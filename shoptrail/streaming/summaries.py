"""Streaming jobs that aggregate each distinct event into a summary table exactly once."""

from abc import abstractmethod
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructType,
    TimestampNTZType,
)

from shoptrail.datasets.extract import clean_source_rows
from shoptrail.functions.actions import PURCHASE, has, is_sale, is_event_type
from shoptrail.functions.categories import main_category
from shoptrail.functions.faults import any_of
from shoptrail.functions.prices import is_free, is_positive
from shoptrail.functions.times import (
    DAY,
    day_of,
    timestamp_literal,
    start_of_hour,
    time_slot,
)
from shoptrail.schemas import EVENTS, conform_to_schema, schema_of
from shoptrail.session import materialize
from shoptrail.streaming.job import (
    ROCKSDB_STATE_SETTINGS,
    StreamJob,
    deduplicate_stream,
)
from shoptrail.warehouse.table import Table


class EventSummary(StreamJob):
    """Base job that merges each batch's new events into the affected partitions via ``fold``."""

    state_settings = ROCKSDB_STATE_SETTINGS
    schema: StructType
    partition_by: str

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.summary = Table(
            spark, f"{self.path}/summary", self.schema, self.partition_by
        )

    @abstractmethod
    def fold(self, existing: DataFrame, events: DataFrame) -> DataFrame:
        """Merge new events into the given summary rows and return the result."""

    def watched(self, events: DataFrame) -> DataFrame:
        """Filter to the events the summary needs. Only these enter the deduplication state."""
        return events

    def prepare(self, stream: DataFrame) -> DataFrame:
        return deduplicate_stream(
            self.watched(clean_source_rows(conform_to_schema(stream, EVENTS)))
        )

    def load(self, batch: DataFrame, load_id: str) -> None:
        if days := [day for (day,) in batch.select(day_of()).distinct().collect()]:
            self.summary.revise(
                load_id, lambda existing: self.fold(existing, batch), days
            )

    def read(self) -> DataFrame:
        return self.summary.read()


class HourlyRevenue(EventSummary):
    """Aggregates event count, sales and revenue by clock hour and main category."""

    schema = schema_of(
        hour_start=TimestampNTZType(),
        main_category=StringType(),
        event_count=LongType(),
        sales=LongType(),
        revenue=DoubleType(),
    )
    partition_by = "hour_start"

    def fold(self, existing: DataFrame, events: DataFrame) -> DataFrame:
        increments = events.select(
            start_of_hour().alias("hour_start"),
            main_category().alias("main_category"),
            F.lit(1).alias("event_count"),
            F.when(is_sale(), 1).otherwise(0).alias("sales"),
            F.when(is_sale(), F.col("price")).otherwise(0.0).alias("revenue"),
        )
        totals = [
            F.sum(name).alias(name) for name in ("event_count", "sales", "revenue")
        ]
        return (
            existing.unionByName(increments)
            .groupBy("hour_start", "main_category")
            .agg(*totals)
        )


def get_list_prices(history: DataFrame) -> DataFrame:
    """Return each product's latest positive price, breaking ties by highest price."""
    priced = history.filter(has("event_time", "product_id") & is_positive())
    latest_price = F.max(F.struct("event_time", "price"))["price"]
    return priced.groupBy("product_id").agg(latest_price.alias("list_price"))


class FreeProductAlerts(EventSummary):
    """Emits one alert per day for each product that appears as free despite having a list price."""

    schema = schema_of(
        product_id=LongType(),
        event_day=DateType(),
        list_price=DoubleType(),
        first_free=TimestampNTZType(),
        free_events=LongType(),
        free_purchases=LongType(),
    )
    partition_by = "event_day"

    def __init__(self, history: DataFrame, path: str):
        super().__init__(history.sparkSession, path)
        self._list_prices = materialize(get_list_prices(history))

    def watched(self, events: DataFrame) -> DataFrame:
        return events.filter(is_free() & has("product_id"))

    def fold(self, existing: DataFrame, events: DataFrame) -> DataFrame:
        increments = events.groupBy("product_id", day_of().alias("event_day")).agg(
            F.min("event_time").alias("first_free"),
            F.count("*").alias("free_events"),
            F.count_if(is_event_type(PURCHASE)).alias("free_purchases"),
        )
        return (
            existing.unionByName(increments.join(self._list_prices, "product_id"))
            .groupBy("product_id", "event_day")
            .agg(
                F.min_by("list_price", "first_free").alias("list_price"),
                F.min("first_free").alias("first_free"),
                F.sum("free_events").alias("free_events"),
                F.sum("free_purchases").alias("free_purchases"),
            )
        )


class VisitSessionizer(EventSummary):
    """Sessionizes each user's events into visits, splitting on gaps longer than ``max_pause``.

    Existing visits and new events are merged as intervals, so a late event can extend a visit or
    merge two. Events are pre-aggregated into time buckets of length ``max_pause``, which cannot
    contain a visit boundary. This limits skew: even the most active user has at most a few dozen
    rows per day to sort.
    """

    schema = schema_of(
        user_id=LongType(),
        started_at=TimestampNTZType(),
        ended_at=TimestampNTZType(),
        event_count=LongType(),
        purchases=LongType(),
    )
    partition_by = "ended_at"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        max_pause: timedelta = timedelta(minutes=30),
    ):
        if not timedelta(seconds=1) <= max_pause <= DAY:
            raise ValueError("max_pause must lie between a second and a day")
        super().__init__(spark, path)
        self.max_pause = max_pause

    def watched(self, events: DataFrame) -> DataFrame:
        return events.filter(has("user_id"))

    def load(self, batch: DataFrame, load_id: str) -> None:
        """Update the visits of the batch's users, rewriting only the affected end-date partitions.

        Other users' visits in those partitions are carried over without a shuffle.
        """
        time_bounds = F.min("event_time"), F.max("event_time")
        daily_ranges = batch.groupBy(day_of()).agg(*time_bounds).collect()
        if not daily_ranges:
            return
        users = materialize(batch.select("user_id").distinct())
        gap = self.max_pause
        start = F.col("started_at")
        end = F.col("ended_at")
        overlap_conditions = [
            (end >= timestamp_literal(first - gap))
            & (start <= timestamp_literal(last + gap))
            for _, first, last in daily_ranges
        ]
        event_days = [day for day, *_ in daily_ranges]
        candidates = self.summary.read(
            [d for d in self.summary.days() if d >= min(event_days) - DAY]
        )
        affected = candidates.filter(any_of(overlap_conditions)).join(
            users, "user_id", "left_semi"
        )

        def merge_visits(existing: DataFrame) -> DataFrame:
            matched, unmatched = (
                existing.join(users, "user_id", how) for how in ("semi", "anti")
            )
            return unmatched.unionByName(self.fold(matched, batch))

        days = {*event_days, *self.summary.days_in(affected)}
        self.summary.revise(load_id, merge_visits, days, clustered=True)

    def fold(self, existing: DataFrame, events: DataFrame) -> DataFrame:
        time_buckets = (
            events.groupBy(
                "user_id", time_slot(F.col("event_time"), self.max_pause).alias("slot")
            )
            .agg(
                F.min("event_time").alias("started_at"),
                F.max("event_time").alias("ended_at"),
                F.count("*").alias("event_count"),
                F.count_if(is_event_type(PURCHASE)).alias("purchases"),
            )
            .drop("slot")
        )
        user_window = Window.partitionBy("user_id").orderBy("started_at")
        prev_end = F.max("ended_at").over(
            user_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return (
            existing.unionByName(time_buckets)
            .withColumn(
                "after_pause", F.col("started_at") > prev_end + F.lit(self.max_pause)
            )
            .withColumn("visit", F.count_if("after_pause").over(user_window))
            .groupBy("user_id", "visit")
            .agg(
                F.min("started_at").alias("started_at"),
                F.max("ended_at").alias("ended_at"),
                F.sum("event_count").alias("event_count"),
                F.sum("purchases").alias("purchases"),
            )
            .drop("visit")
        )
