"""Customer reports: RFM scores, cohort retention and active users."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.analytics.revenue import sales
from shoptrail.functions.actions import has
from shoptrail.functions.times import day_of, week_of
from shoptrail.operators.ordered import exact_quantiles
from shoptrail.session import materialize

_QUINTILES = {"q1": 20, "q2": 40, "q3": 60, "q4": 80}
_RFM_SCORE_COLUMNS = {
    "r_score": "last_day",
    "f_score": "purchase_days",
    "m_score": "spend_cents",
}


def compute_rfm_scores(source: DataFrame) -> DataFrame:
    """Score every buyer from 1 to 5 on recency, frequency and monetary value.

    A score is 1 plus a point for each full 20% of buyers that rank strictly lower. This equals
    counting the exact quintile boundaries a buyer exceeds, which avoids a global sort.
    """
    buyers = materialize(
        sales(source.filter(has("user_id")))
        .groupBy("user_id")
        .agg(
            F.unix_date(F.max("event_day")).alias("last_day"),
            F.count_distinct("event_day").alias("purchase_days"),
            F.sum("cents").alias("spend_cents"),
        )
    )
    measures = buyers.unpivot([], list(_RFM_SCORE_COLUMNS.values()), "measure", "value")
    quantiles = exact_quantiles(measures, ["measure"], "value", **_QUINTILES, best=100)
    quantiles_by_measure = {row["measure"]: row.asDict() for row in quantiles.collect()}

    def get_quantile(measure: str, name: str) -> Column:
        return F.lit(quantiles_by_measure.get(measure, {}).get(name))

    def score(measure: str) -> Column:
        return 1 + sum(
            (F.col(measure) > get_quantile(measure, name)).cast("int")
            for name in _QUINTILES
        )

    return buyers.select(
        "user_id",
        (get_quantile("last_day", "best") - F.col("last_day"))
        .cast("int")
        .alias("recency_days"),
        "purchase_days",
        "spend_cents",
        *[score(measure).alias(name) for name, measure in _RFM_SCORE_COLUMNS.items()],
    )


def compute_weekly_retention(source: DataFrame) -> DataFrame:
    """Compute retention by week offset for each weekly cohort of new users."""
    user_weeks = (
        source.filter(has("event_time", "user_id"))
        .select("user_id", week_of().alias("week"))
        .distinct()
    )
    week_offset = (
        (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_offset")
    )
    return (
        user_weeks.withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy("user_id"))
        )
        .groupBy("cohort_week", week_offset)
        .agg(F.count("*").alias("active_users"))
        .withColumn(
            "cohort_size", F.max("active_users").over(Window.partitionBy("cohort_week"))
        )
        .withColumn("retention", F.col("active_users") / F.col("cohort_size"))
    )


def active_users(
    source: DataFrame, window_days: tuple[int, ...] = (1, 7, 30)
) -> DataFrame:
    """Count new users and exact rolling active users for every day with activity.

    Each active day is carried forward until the user's next one, so a user counts once per day
    without a distinct count per window. Only a histogram of the activity gaps is exploded.
    """
    user_days = (
        source.filter(has("event_time", "user_id"))
        .select("user_id", day_of().alias("day"))
        .distinct()
    )
    user_window = Window.partitionBy("user_id").orderBy("day")
    gap_days = F.least(
        F.datediff(F.lead("day").over(user_window), "day"), F.lit(max(window_days))
    )
    age = F.col("age")

    def count_users(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    return (
        user_days.withColumns(
            {"pause": gap_days, "is_new": F.lag("day").over(user_window).isNull()}
        )
        .groupBy("day", "pause", "is_new")
        .count()
        .withColumn("age", F.explode(F.sequence(F.lit(0), F.col("pause") - 1)))
        .groupBy(F.date_add("day", age).alias("event_day"))
        .agg(
            F.min(age).alias("least_age"),
            count_users(F.col("is_new") & (age == 0)).alias("new_users"),
            *[count_users(age < days).alias(f"users_{days}d") for days in window_days],
        )
        .filter("least_age = 0")
        .drop("least_age")
    )
