"""Forecasts daily revenue per main category as a level times a weekday factor."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.analytics.revenue import sales
from shoptrail.datasets.extract import before_day
from shoptrail.functions.times import DAY
from shoptrail.session import materialize


def forecast_revenue(source: DataFrame, cutoff: date, horizon: int = 14) -> DataFrame:
    """Return daily forecast and actual revenue from the cutoff for each category with prior sales.

    Weekday factors come from shop-wide sales counts, which are far more stable than one category's
    revenue. Factors and levels are medians, making the forecast robust to promotions, outages and
    mistyped prices. The full history before the cutoff is used; levels apply linear recency
    weights (1 for the first day, 2 for the second, and so on).
    """
    day = F.col("event_day")
    is_training = F.col("event_day") < cutoff
    daily_sales = materialize(
        sales(source.filter(before_day(cutoff + horizon * DAY)))
        .groupBy("main_category", "event_day")
        .agg(F.count("*").alias("sales"), F.sum("price").alias("revenue"))
    )
    first_day = daily_sales.select(F.min(day)).scalar()
    series = materialize(
        daily_sales.filter(is_training)
        .select("main_category")
        .distinct()
        .withColumn("days", F.sequence(first_day, F.lit(cutoff + (horizon - 1) * DAY)))
        .select(
            "main_category", F.posexplode("days").alias("earlier_days", "event_day")
        )
        .join(daily_sales, ["main_category", "event_day"], "left")
        .fillna(0)
        .withColumn("weekday", F.weekday(day))
    )
    weekday_factors = (
        series.filter(is_training)
        .groupBy("event_day", "weekday")
        .agg(F.sum("sales").alias("sales"))
        .groupBy("weekday")
        .agg(F.median("sales").alias("factor"))
    )
    seasonal = series.join(weekday_factors, "weekday", "left")
    level = F.percentile(
        F.try_divide("revenue", "factor"), 0.5, F.col("earlier_days") + 1
    )
    levels = (
        seasonal.filter(is_training).groupBy("main_category").agg(level.alias("level"))
    )
    return (
        seasonal.filter(~is_training)
        .join(levels, "main_category")
        .selectExpr(
            "main_category",
            "event_day",
            "revenue AS actual_revenue",
            "coalesce(level * factor, 0) AS forecast_revenue",
        )
    )
