"""Predicts which recently active users will churn."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.datasets.extract import before_day
from shoptrail.functions.actions import has
from shoptrail.functions.times import DAY, day_of
from shoptrail.models.classifier import BinaryClassifier
from shoptrail.session import materialize

ACTIVE_DAYS = 28
CHURN_WINDOW_DAYS = 14

FEATURES = ("log_active_days", "log_days_absent", "log_earlier_days")


def _build_snapshots(
    source: DataFrame, cutoff: date, training_snapshots: int | None
) -> DataFrame:
    """Build snapshots of active users at the cutoff and every ``CHURN_WINDOW_DAYS`` before it.

    Each activity day is exploded only to the few snapshots whose feature or label window covers it.
    """
    event_filter = before_day(cutoff + CHURN_WINDOW_DAYS * DAY) & has("user_id")
    snapshot_filter = F.col("as_of") <= cutoff
    if training_snapshots is not None:
        oldest_snapshot = cutoff - training_snapshots * CHURN_WINDOW_DAYS * DAY
        event_filter &= ~before_day(oldest_snapshot - 2 * ACTIVE_DAYS * DAY)
        snapshot_filter &= F.col("as_of") >= oldest_snapshot
    min_as_of = F.date_sub(
        "day", F.pmod(F.datediff("day", F.lit(cutoff)), CHURN_WINDOW_DAYS)
    )
    max_as_of = F.date_add("day", 2 * ACTIVE_DAYS)
    as_of_days = F.sequence(
        min_as_of, max_as_of, F.expr(f"INTERVAL {CHURN_WINDOW_DAYS} DAYS")
    )
    age_days = F.datediff("as_of", "day")
    is_recent = age_days.between(1, ACTIVE_DAYS)
    is_prior_period = age_days.between(ACTIVE_DAYS + 1, 2 * ACTIVE_DAYS)
    return (
        source.filter(event_filter)
        .select("user_id", day_of().alias("day"))
        .distinct()
        .withColumn("as_of", F.explode(as_of_days))
        .filter(snapshot_filter)
        .groupBy("user_id", "as_of")
        .agg(
            F.count_if(is_recent).alias("active_days"),
            F.log(F.min(F.when(is_recent, age_days))).alias("log_days_absent"),
            F.log1p(F.count_if(is_prior_period)).alias("log_earlier_days"),
            (F.count_if(age_days.between(1 - CHURN_WINDOW_DAYS, 0)) == 0).alias(
                "churned"
            ),
        )
        .filter("active_days > 0")
        .withColumn("log_active_days", F.log("active_days"))
    )


def predict_churn(
    source: DataFrame,
    cutoff: date,
    model_path: str,
    training_snapshots: int | None = None,
) -> DataFrame:
    """Predict two-week churn probability for each user active in the four weeks before the cutoff.

    The model is trained on snapshots taken every two weeks over the full history, or only the
    latest ``training_snapshots`` of them, and saved. Events on or after the cutoff are used only
    to populate the ``churned`` label for evaluation.
    """
    snapshots = materialize(_build_snapshots(source, cutoff, training_snapshots))
    classifier = BinaryClassifier(model_path, FEATURES)
    classifier.train(snapshots.filter(F.col("as_of") < cutoff), "churned")
    scored = classifier.score(snapshots.filter(F.col("as_of") == cutoff))
    return scored.select("user_id", "active_days", "churned", "probability")
