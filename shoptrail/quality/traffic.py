"""Detect invalid traffic: double-fired events and bot accounts."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.datasets.extract import deduplicate_events
from shoptrail.functions.actions import PURCHASE, SESSION_KEY, has, is_event_type
from shoptrail.functions.times import time_slot
from shoptrail.operators.ordered import with_overlapping_bands
from shoptrail.operators.skew import salted_join
from shoptrail.session import materialize

_ACTION_KEYS = (*SESSION_KEY, "product_id", "event_type")


def find_double_fires(
    source_df: DataFrame, max_gap: timedelta = timedelta(seconds=2)
) -> DataFrame:
    """Return events that repeat the same session, product and event type within ``max_gap``."""
    actions_df = deduplicate_events(
        source_df.select(*_ACTION_KEYS, "event_time")
    ).filter(has(*_ACTION_KEYS))
    action_window = Window.partitionBy(*_ACTION_KEYS, "band").orderBy("event_time")
    is_double_fire = F.col("event_time") <= F.col("previous_time") + F.lit(max_gap)
    return (
        with_overlapping_bands(actions_df, "event_time", max_gap)
        .withColumn("previous_time", F.lag("event_time").over(action_window))
        .filter(F.col("own_band") & is_double_fire)
        .drop("band", "own_band")
    )


def _compute_peak_event_counts(
    events_df: DataFrame, window_size: timedelta
) -> DataFrame:
    """Return each user's maximum event count over a sliding window of ``window_size``.

    Each event contributes +1 at its timestamp and -1 one window later. A running sum of these
    deltas gives the count for every window in linear time, regardless of event density.
    """
    counts_df = events_df.groupBy("user_id", "event_time").count()
    time, count = F.col("event_time"), F.col("count")
    deltas = F.stack(F.lit(2), time, count, time + F.lit(window_size), -count).alias(
        "time", "change"
    )
    running_window = Window.partitionBy("user_id", "band").orderBy("time")
    return (
        with_overlapping_bands(counts_df, "event_time", window_size)
        .select("user_id", "band", deltas)
        .withColumn("in_span", F.sum("change").over(running_window))
        .groupBy("user_id")
        .agg(F.max("in_span").alias("peak_count"))
    )


def _find_burst_candidates(
    df: DataFrame, window_size: timedelta, min_events: int
) -> DataFrame:
    """Prefilter users who could reach ``min_events``, using two columns and no deduplication.

    A sliding window overlaps at most two tumbling windows of the same size, so one of them must
    contain at least half of its events.
    """
    counts_df = df.groupBy(
        "user_id", time_slot(F.col("event_time"), window_size)
    ).count()
    return materialize(
        counts_df.filter(F.col("count") * 2 >= min_events).select("user_id").distinct()
    )


def find_burst_users(
    source_df: DataFrame,
    window_size: timedelta = timedelta(seconds=60),
    min_events: int = 20,
) -> DataFrame:
    """Return users with at least ``min_events`` in any sliding window, and their overall totals."""
    valid_df = source_df.filter(has("event_time", "user_id"))
    candidates_df = _find_burst_candidates(valid_df, window_size, min_events)
    events_df = materialize(
        deduplicate_events(
            salted_join(valid_df, candidates_df, ["user_id"], "left_semi")
        )
    )
    totals_df = events_df.groupBy("user_id").agg(
        F.count("*").alias("event_count"),
        F.count_distinct("product_id").alias("product_count"),
        F.count_if(is_event_type(PURCHASE)).alias("purchase_count"),
    )
    return (
        _compute_peak_event_counts(events_df, window_size)
        .filter(F.col("peak_count") >= min_events)
        .join(totals_df, "user_id")
    )
