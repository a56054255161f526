"""Predicts whether a product added to the cart will be purchased in the same session."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.datasets.extract import before_day
from shoptrail.functions.actions import (
    CART,
    SESSION_PRODUCT_KEY,
    PURCHASE,
    SESSION_KEY,
    has,
    in_session,
    is_event_type,
    event_time_if_type,
)
from shoptrail.functions.prices import is_positive
from shoptrail.functions.times import day_of, midnight
from shoptrail.models.classifier import BinaryClassifier
from shoptrail.operators.skew import salted_join
from shoptrail.session import materialize

FEATURES = ("log_price", "unpriced", "user_record", "product_record")

# Additive smoothing: a lift based on this many carts is shrunk by half.
USER_SMOOTHING = 5
PRODUCT_SMOOTHING = 20

# Cap on a session's total sample weight, so that bots cannot dominate training.
MAX_SESSION_WEIGHT = 3


def _build_examples(source: DataFrame, cutoff: date) -> DataFrame:
    """Build one row per session and carted product. ``label`` is the outcome as of the cutoff."""
    cart = F.struct("event_time", F.when(is_positive(), F.col("price")).alias("price"))
    carted_at = F.col("cart.event_time")
    return (
        source.filter(
            is_event_type(CART, PURCHASE)
            & in_session()
            & has("event_time", "product_id")
        )
        .groupBy(*SESSION_PRODUCT_KEY)
        .agg(
            F.min(F.when(is_event_type(CART), cart)).alias("cart"),
            F.max(event_time_if_type(PURCHASE)).alias("bought"),
            F.max(F.when(before_day(cutoff), event_time_if_type(PURCHASE))).alias(
                "bought_early"
            ),
        )
        .filter(has("cart"))
        .select(
            *SESSION_PRODUCT_KEY,
            carted_at.alias("carted_at"),
            day_of(carted_at).alias("day"),
            (carted_at < midnight(cutoff)).alias("is_training"),
            F.coalesce(F.col("bought") >= carted_at, F.lit(False)).alias("purchased"),
            F.coalesce(F.col("bought_early") >= carted_at, F.lit(False)).alias("label"),
            F.coalesce(F.log1p("cart.price"), F.lit(0.0)).alias("log_price"),
            F.col("cart.price").isNull().cast("double").alias("unpriced"),
        )
    )


def _with_sample_weights(examples: DataFrame) -> DataFrame:
    """Add each example's training ``weight``, which is 0 on or after the cutoff."""
    session_counts = examples.filter("is_training").groupBy(*SESSION_KEY).count()
    capped_sessions = materialize(
        session_counts.filter(F.col("count") > MAX_SESSION_WEIGHT)
    )
    weight = F.coalesce(MAX_SESSION_WEIGHT / F.col("count"), F.lit(1.0))
    return (
        salted_join(examples, capped_sessions, SESSION_KEY, "left")
        .withColumn("weight", F.when(F.col("is_training"), weight).otherwise(0.0))
        .withColumn("bought", F.col("weight") * F.col("label").cast("int"))
        .drop("count")
    )


def _compute_historical_lift(
    examples: DataFrame, key: str, output_col: str, base_rate: float, smoothing: int
) -> DataFrame:
    """Compute the smoothed conversion lift over the base rate for each key and day.

    Only training examples from earlier days are used, to prevent target leakage.
    """
    prior_days = (
        Window.partitionBy(key)
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carts = F.sum("carts").over(prior_days)
    purchases = F.sum("bought").over(prior_days)
    lift = F.coalesce((purchases - carts * base_rate) / (carts + smoothing), F.lit(0.0))
    return (
        examples.groupBy(key, "day")
        .agg(F.sum("weight").alias("carts"), F.sum("bought").alias("bought"))
        .select(key, "day", lift.alias(output_col))
    )


def predict_cart_purchases(
    source: DataFrame, cutoff: date, model_path: str
) -> DataFrame:
    """Train on events before the cutoff, save the model, and score carts on or after the cutoff.

    The features are the price at add-to-cart time and the historical conversion lift of the user
    and of the product.
    """
    examples = materialize(
        _with_sample_weights(materialize(_build_examples(source, cutoff)))
    )
    (base_rate,) = examples.selectExpr(
        "coalesce(try_divide(sum(bought), sum(weight)), 0)"
    ).first()
    user_lift = _compute_historical_lift(
        examples, "user_id", "user_record", base_rate, USER_SMOOTHING
    )
    product_lift = _compute_historical_lift(
        examples, "product_id", "product_record", base_rate, PRODUCT_SMOOTHING
    )
    with_user_lift = materialize(salted_join(examples, user_lift, ["user_id", "day"]))
    features_df = materialize(
        salted_join(with_user_lift, product_lift, ["product_id", "day"])
    )

    classifier = BinaryClassifier(model_path, FEATURES)
    classifier.train(features_df.filter("is_training"), "label", "weight")
    scored = classifier.score(features_df.filter("NOT is_training"))
    return scored.select(*SESSION_PRODUCT_KEY, "carted_at", "purchased", "probability")
