"""Queries that run each streaming job to completion, replaying a data directory in micro-batches."""

import math

from pyspark.sql import DataFrame, SparkSession

from shoptrail.sandbox import create_empty_warehouse, restore_staged_csv
from shoptrail.session import scratch_path
from shoptrail.sources.parquet import read_feed, read_history, read_live
from shoptrail.streaming.job import REPLAY_BATCHES, replay
from shoptrail.streaming.loads import CsvIngest, Deduplication, WarehouseLoad
from shoptrail.streaming.monitors import CartPurchases, CurrentPrices, ErrorRate
from shoptrail.streaming.summaries import (
    FreeProductAlerts,
    HourlyRevenue,
    VisitSessionizer,
)


def _live_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return replay(read_live(spark, data_dir), scratch_path(spark, "landing"))


def stream_warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the live events into an empty warehouse and return the rows of its four tables."""
    job = WarehouseLoad(
        create_empty_warehouse(spark), scratch_path(spark, "warehouse-load")
    )
    return job.catch_up(_live_stream(spark, data_dir))


def stream_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the staged CSV files as a stream and return the per-file results."""
    files = restore_staged_csv(spark, data_dir)
    files_per_batch = math.ceil(len(files.text()._jdf.inputFiles()) / REPLAY_BATCHES)
    job = CsvIngest(files, scratch_path(spark, "csv-ingest"))
    return job.catch_up(job.watch(files_per_batch))


def stream_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed's deliveries and return the deduplicated events."""
    deliveries = replay(read_feed(spark, data_dir), scratch_path(spark, "landing"))
    return Deduplication(spark, scratch_path(spark, "dedup")).catch_up(deliveries)


def stream_hourly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the live stream's traffic and revenue by hour and main category."""
    job = HourlyRevenue(spark, scratch_path(spark, "hourly-revenue"))
    return job.catch_up(_live_stream(spark, data_dir))


def stream_error_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rate of incomplete live rows per one-hour sliding window and flag outages."""
    job = ErrorRate(spark, scratch_path(spark, "error-rate"))
    return job.catch_up(_live_stream(spark, data_dir))


def stream_free_product_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily alerts for products that are priced in the history but free in the stream."""
    job = FreeProductAlerts(
        read_history(spark, data_dir), scratch_path(spark, "free-alerts")
    )
    return job.catch_up(_live_stream(spark, data_dir))


def stream_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the live stream into visits, splitting on inactivity gaps over 30 minutes."""
    return VisitSessionizer(spark, scratch_path(spark, "visits")).catch_up(
        _live_stream(spark, data_dir)
    )


def stream_cart_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each live cart event to the purchase that followed within an hour."""
    job = CartPurchases(spark, scratch_path(spark, "cart-purchases"))
    return job.catch_up(_live_stream(spark, data_dir))


def stream_current_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's latest price in the live stream."""
    job = CurrentPrices(spark, scratch_path(spark, "current-prices"))
    return job.catch_up(_live_stream(spark, data_dir))
