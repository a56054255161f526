"""Read-only audits that reconcile the warehouse with its sources."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.datasets.extract import (
    deduplicate_events,
    clean_source_rows,
    filter_backfill_window,
)
from shoptrail.datasets.transforms import build_core_rows, build_revenue_rows
from shoptrail.functions.actions import is_sale
from shoptrail.functions.times import day_of
from shoptrail.operators.rows import count_rows_by_side
from shoptrail.schemas import CORE


def reconcile(source: DataFrame, core: DataFrame) -> DataFrame:
    """Count distinct matched and unmatched core rows, plus warehouse duplicates, per day."""
    row_counts = count_rows_by_side(
        in_source=build_core_rows(clean_source_rows(source)),
        stored=core.filter("event_time IS NOT NULL"),
    )
    in_source = F.col("in_source") > 0
    in_warehouse = F.col("stored") > 0
    return row_counts.groupBy(day_of().alias("event_day")).agg(
        F.count_if(in_source & in_warehouse).alias("matched"),
        F.count_if(~in_warehouse).alias("source_only"),
        F.count_if(~in_source).alias("warehouse_only"),
        (F.sum("stored") - F.count_if(in_warehouse)).alias("surplus_copies"),
    )


def rows_lost_by_backfill(
    core: DataFrame, history: DataFrame, live: DataFrame, run_date: date
) -> DataFrame:
    """Return the distinct core rows a backfill would drop; ``in_live`` flags reloadable ones."""
    row_counts = count_rows_by_side(
        stored=core,
        backfilled=build_core_rows(
            clean_source_rows(filter_backfill_window(history, run_date))
        ),
        live=build_core_rows(clean_source_rows(live)),
    )
    lost_rows = row_counts.filter("stored > 0 AND backfilled = 0")
    return lost_rows.select(*CORE.names, (F.col("live") > 0).alias("in_live"))


def sales_lost_by_merge(source: DataFrame) -> DataFrame:
    """Return the daily sales undercount caused by merging into the revenue table.

    Revenue rows have no user or session, so two users buying the same product at the same
    timestamp produce identical rows, which the merge deduplicates.
    """
    row_counts = count_rows_by_side(
        copies=build_revenue_rows(
            build_core_rows(deduplicate_events(source.filter(is_sale())))
        )
    )
    return row_counts.groupBy(day_of().alias("event_day")).agg(
        F.sum("copies").alias("sales"),
        F.sum(F.col("copies") * F.col("price")).alias("revenue"),
        F.count("*").alias("merged_sales"),
        F.sum("price").alias("merged_revenue"),
        F.sum(F.col("copies") - 1).alias("lost_sales"),
    )
