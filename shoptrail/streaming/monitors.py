"""Streaming jobs that monitor tracking errors, cart conversions and prices."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, LongType, TimestampNTZType

from shoptrail.datasets.extract import clean_source_rows
from shoptrail.functions.actions import (
    CART,
    USER_PRODUCT_KEY,
    PURCHASE,
    has,
    is_event_type,
)
from shoptrail.functions.faults import has_missing_value
from shoptrail.functions.prices import is_valid_price, normalise_zero
from shoptrail.functions.times import DAY, day_of
from shoptrail.operators.ordered import with_next_match
from shoptrail.schemas import EVENTS, conform_to_schema, schema_of, subset
from shoptrail.session import materialize
from shoptrail.streaming.job import (
    ROCKSDB_STATE_SETTINGS,
    StreamJob,
    deduplicate_stream,
    is_untracked_by_state,
)
from shoptrail.warehouse.table import Table

MIN_ALERT_ROWS = 10
STATE_STORES = 4

# Compact recent price changes into the price table once they reach this fraction of its size.
COMPACTION_RATIO = 0.25

_WINDOW_SCHEMA = schema_of(
    window_start=TimestampNTZType(),
    row_count=LongType(),
    error_count=LongType(),
    alert=BooleanType(),
)
_ACTION_SCHEMA = subset(EVENTS, *USER_PRODUCT_KEY, "event_type", "event_time")
_MATCH_SCHEMA = schema_of(
    user_id=LongType(),
    product_id=LongType(),
    carted_at=TimestampNTZType(),
    purchased_at=TimestampNTZType(),
)
_PRICE_SCHEMA = schema_of(
    product_id=LongType(),
    price=DoubleType(),
    priced_at=TimestampNTZType(),
    lowest_price=DoubleType(),
    highest_price=DoubleType(),
)


class ErrorRate(StreamJob):
    """Counts total and incomplete rows per one-hour sliding window, alerting if most are incomplete.

    The counts live in Spark's state store. With only 96 windows per day, no eviction is needed.
    """

    output_mode = "update"
    # A streaming query opens one state store per shuffle partition.
    state_settings = {"spark.sql.shuffle.partitions": str(STATE_STORES)}

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.windows = Table(
            spark, f"{self.path}/windows", _WINDOW_SCHEMA, partition_by="window_start"
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        row_count = F.col("row_count")
        error_count = F.col("error_count")
        return (
            clean_source_rows(conform_to_schema(stream, EVENTS))
            .select("event_time", has_missing_value(EVENTS).alias("is_error"))
            .groupBy(
                F.window("event_time", "1 hour", "15 minutes")["start"].alias(
                    "window_start"
                )
            )
            .agg(
                F.count("*").alias("row_count"),
                F.count_if("is_error").alias("error_count"),
            )
            .withColumn(
                "alert", (row_count >= MIN_ALERT_ROWS) & (error_count * 2 > row_count)
            )
        )

    def load(self, batch: DataFrame, load_id: str) -> None:
        def upsert(existing: DataFrame) -> DataFrame:
            return existing.join(batch, "window_start", "left_anti").unionByName(batch)

        self.windows.revise(load_id, upsert, self.windows.days_in(batch))

    def read(self) -> DataFrame:
        return self.windows.read()


class CartPurchases(StreamJob):
    """Matches each cart event to the user's next purchase of the product ``within`` a time limit.

    Carts and purchases are stored on arrival, in either order. Only the user-product keys in a batch
    are rematched; other matches in the affected partitions are carried over without a shuffle.
    """

    state_settings = ROCKSDB_STATE_SETTINGS

    def __init__(
        self, spark: SparkSession, path: str, within: timedelta = timedelta(hours=1)
    ):
        if within > DAY:
            raise ValueError("a purchase is looked for a day ahead at most")
        super().__init__(spark, path)
        self.within = within
        self.actions = Table(
            spark, f"{self.path}/actions", _ACTION_SCHEMA, partition_by="event_time"
        )
        self.matches = Table(
            spark, f"{self.path}/matches", _MATCH_SCHEMA, partition_by="carted_at"
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        is_valid_action = is_event_type(CART, PURCHASE) & has(
            "event_time", *USER_PRODUCT_KEY
        )
        return deduplicate_stream(
            stream.filter(is_valid_action).select(*_ACTION_SCHEMA.names)
        )

    def load(self, batch: DataFrame, load_id: str) -> None:
        days = self.actions.days_in(batch)
        if not days:
            return
        self.actions.merge(batch, days, load_id, is_untracked_by_state(load_id))
        lookback = batch.withColumn(
            "event_time", F.col("event_time") - F.lit(self.within)
        )
        cart_days = {
            *days,
            *self.actions.days_in(lookback.filter(is_event_type(PURCHASE))),
        }
        join_keys = list(USER_PRODUCT_KEY)
        changed_keys = materialize(batch.select(*join_keys).distinct())

        def recompute_matches(existing: DataFrame) -> DataFrame:
            candidates = self.actions.read(
                {*cart_days, *(day + DAY for day in cart_days)}
            )
            actions = materialize(candidates.join(changed_keys, join_keys, "left_semi"))
            carts = actions.filter(is_event_type(CART) & day_of().isin(*cart_days))
            matches = with_next_match(
                carts.select(*join_keys, F.col("event_time").alias("carted_at")),
                actions.filter(is_event_type(PURCHASE)).withColumnRenamed(
                    "event_time", "purchased_at"
                ),
                join_keys,
                "carted_at",
                "purchased_at",
                self.within,
            )
            return existing.join(changed_keys, join_keys, "left_anti").unionByName(
                matches
            )

        self.matches.revise(load_id, recompute_matches, cart_days, clustered=True)

    def read(self) -> DataFrame:
        return self.matches.read()


def _latest_prices(prices: DataFrame) -> DataFrame:
    return prices.groupBy("product_id").agg(
        F.max(F.struct("priced_at", "price"))["price"].alias("price"),
        F.max("priced_at").alias("priced_at"),
        F.min("lowest_price").alias("lowest_price"),
        F.max("highest_price").alias("highest_price"),
    )


class CurrentPrices(StreamJob):
    """Tracks each product's latest price by event time, and its all-time minimum and maximum.

    Rewriting the whole catalogue for every batch would cause heavy write amplification. Upserts are
    instead appended to a small table of recent changes, which is merged on read and compacted into
    the price table once it is large enough. Compaction is idempotent.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.prices = Table(spark, f"{self.path}/prices", _PRICE_SCHEMA)
        self.recent = Table(spark, f"{self.path}/recent", _PRICE_SCHEMA)

    def prepare(self, stream: DataFrame) -> DataFrame:
        price_cols = {
            name: normalise_zero()
            for name in ("price", "lowest_price", "highest_price")
        }
        return (
            stream.filter(has("event_time", "product_id") & is_valid_price())
            .withColumns({"priced_at": F.col("event_time"), **price_cols})
            .select(*_PRICE_SCHEMA.names)
        )

    def load(self, batch: DataFrame, load_id: str) -> None:
        self.prices.complete_revision()
        if self.recent.size() < self.prices.size() * COMPACTION_RATIO:
            self.recent.append(_latest_prices(batch))
            return
        changes = self.recent.read().unionByName(batch)
        self.prices.revise(
            load_id, lambda existing: _latest_prices(existing.unionByName(changes))
        )
        self.recent.replace(changes.limit(0))

    def read(self) -> DataFrame:
        return _latest_prices(self.prices.read().unionByName(self.recent.read()))
