"""Revenue reports. A sale is a distinct purchase event with a finite, non-negative price."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.datasets.extract import deduplicate_events
from shoptrail.functions.actions import has, is_sale
from shoptrail.functions.categories import category_levels
from shoptrail.functions.prices import cents
from shoptrail.functions.times import day_of
from shoptrail.operators.ordered import RunningAggregate, top_per_key, with_positions
from shoptrail.session import materialize

# A product gets the first class whose threshold exceeds the revenue share of all higher ranks.
ABC_THRESHOLD_PERCENTS = {"A": 80, "B": 95}
DEFAULT_ABC_CLASS = "C"


def sales(source: DataFrame) -> DataFrame:
    """Return deduplicated sales with ``event_day``, category levels and the price in ``cents``."""
    derived_cols = {"event_day": day_of(), "cents": cents(), **category_levels()}
    return deduplicate_events(source.filter(is_sale())).withColumns(derived_cols)


def compute_sales_rollup(source: DataFrame) -> DataFrame:
    """Roll up sales, revenue and buyers by day, main and sub category; ``depth`` is the level."""
    levels = ["event_day", "main_category", "sub_category"]
    depth = F.lit(len(levels)) - F.bit_count(F.grouping_id())
    return (
        sales(source)
        .rollup(*levels)
        .agg(
            depth.alias("depth"),
            F.count("*").alias("sales"),
            F.sum("price").alias("revenue"),
            F.count_distinct("user_id").alias("buyers"),
        )
        .select("depth", *levels, "sales", "revenue", "buyers")
    )


def rank_top_brands(source: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top brands by revenue per month and main category, with their market share."""
    market_keys = ["month_start", "main_category"]
    brand_totals = materialize(
        sales(source)
        .groupBy(
            F.trunc("event_day", "month").alias("month_start"), "main_category", "brand"
        )
        .agg(F.count("*").alias("sales"), F.sum("cents").alias("revenue_cents"))
    )
    market_totals = brand_totals.groupBy(*market_keys).agg(
        F.sum("revenue_cents").alias("market_cents")
    )
    share = F.try_divide("revenue_cents", "market_cents").alias("share")
    return (
        top_per_key(
            brand_totals.filter(has("brand")),
            market_keys,
            [F.desc("revenue_cents"), "brand"],
            top_n,
        )
        .join(market_totals, market_keys)
        .select(*market_keys, "position", "brand", "sales", "revenue_cents", share)
    )


def compute_daily_trend(source: DataFrame) -> DataFrame:
    """Compute zero-filled daily revenue per main category, weekly and running totals and growth."""
    daily_revenue = materialize(
        sales(source)
        .groupBy("main_category", "event_day")
        .agg(F.sum("cents").alias("cents"))
    )
    date_spine = daily_revenue.select(
        F.sequence(F.min("event_day"), F.max("event_day"))
    ).scalar()
    zero_rows = (
        daily_revenue.select("main_category")
        .distinct()
        .withColumn("days", date_spine)
        .select("main_category", F.explode("days"), F.lit(0))
    )
    category_window = Window.partitionBy("main_category").orderBy("event_day")
    prev_week_cents = F.lag("week_cents", 7).over(category_window)
    return (
        daily_revenue.union(zero_rows)
        .groupBy("main_category", "event_day")
        .agg(F.sum("cents").alias("day_cents"))
        .withColumn(
            "week_cents", F.sum("day_cents").over(category_window.rowsBetween(-6, 0))
        )
        .withColumn("total_cents", F.sum("day_cents").over(category_window))
        .withColumn(
            "growth",
            F.try_divide(F.col("week_cents") - prev_week_cents, prev_week_cents),
        )
    )


def classify_products_by_revenue(source: DataFrame) -> DataFrame:
    """Rank products by revenue and assign ABC classes by cumulative revenue share."""
    products = materialize(
        sales(source.filter(has("product_id")))
        .groupBy("product_id")
        .agg(F.sum("cents").alias("revenue_cents"))
    )
    ranked = with_positions(
        products.withColumn("descending", -F.col("revenue_cents")),
        [],
        ["descending", "product_id"],
        cumulative_cents=RunningAggregate(F.sum, "revenue_cents"),
    )
    total_cents = products.select(F.sum("revenue_cents").cast("decimal(30,0)")).scalar()
    preceding_cents = (F.col("cumulative_cents") - F.col("revenue_cents")).cast(
        "decimal(30,0)"
    )
    classes = [
        F.when(preceding_cents * 100 < total_cents * pct, name)
        for name, pct in ABC_THRESHOLD_PERCENTS.items()
    ]
    return ranked.select(
        "product_id",
        "revenue_cents",
        "position",
        "cumulative_cents",
        F.coalesce(*classes, F.lit(DEFAULT_ABC_CLASS)).alias("revenue_class"),
    )
