"""Metrics for late-arriving events."""

from datetime import time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.datasets.extract import clean_source_rows
from shoptrail.functions.times import RUN_TIME, day_of, elapsed_seconds, first_run_date
from shoptrail.operators.ordered import exact_quantiles
from shoptrail.schemas import EVENTS
from shoptrail.session import materialize


def lateness_by_day(feed_df: DataFrame, run_time: time = RUN_TIME) -> DataFrame:
    """Return arrival delay quantiles and event, delivery and missed counts per event day.

    Delay is measured to an event's first delivery. A daily load misses an event if it first arrives
    after the next day's run has started.
    """
    arrival = F.col("arrival")
    arrivals_df = materialize(
        clean_source_rows(feed_df)
        .groupBy(*EVENTS.names)
        .agg(F.min("received_at").alias("arrival"), F.count("*").alias("deliveries"))
        .select(
            day_of().alias("event_day"),
            "deliveries",
            elapsed_seconds(F.col("event_time"), arrival).cast("double").alias("delay"),
            (first_run_date(arrival, run_time) > F.date_add(day_of(), 1)).alias(
                "missed"
            ),
        )
    )
    counts_df = arrivals_df.groupBy("event_day").agg(
        F.count("*").alias("event_count"),
        F.sum("deliveries").alias("delivery_count"),
        F.count_if("missed").alias("missed_count"),
    )
    delay_quantiles_df = exact_quantiles(
        arrivals_df,
        ["event_day"],
        "delay",
        median_delay=50,
        p99_delay=99,
        max_delay=100,
    )
    return counts_df.join(delay_quantiles_df, "event_day")
