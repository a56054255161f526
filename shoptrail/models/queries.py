"""Entry points that train the models on a data directory and save artifacts to scratch space."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shoptrail.dates import TRAINING_CUTOFF
from shoptrail.models.anomalies import score_sessions
from shoptrail.models.carts import predict_cart_purchases
from shoptrail.models.categories import impute_categories
from shoptrail.models.churn import predict_churn
from shoptrail.models.embeddings import embed_products
from shoptrail.models.forecast import forecast_revenue
from shoptrail.models.recommendations import recommend
from shoptrail.models.segments import segment_users
from shoptrail.session import scratch_path
from shoptrail.sources.parquet import read_history, read_history_and_live, write_parquet


def cart_purchase_model(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the purchase probability of each product carted on or after the cutoff."""
    history = read_history(spark, data_dir)
    return predict_cart_purchases(history, cutoff, scratch_path(spark, "cart-model"))


def churn_model(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict each recently active user's churn probability for the two weeks from the cutoff."""
    return predict_churn(
        read_history(spark, data_dir), cutoff, scratch_path(spark, "churn-model")
    )


def product_recommendations(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Save and return the top ten unseen products for each user active before the cutoff."""
    recommendations = recommend(read_history(spark, data_dir), cutoff)
    return write_parquet(recommendations, scratch_path(spark, "recommendations"))


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each user to one of six activity segments."""
    return segment_users(
        read_history(spark, data_dir), scratch_path(spark, "segment-centres")
    )


def category_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted and known main category of each product."""
    return impute_categories(read_history(spark, data_dir))


def revenue_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Return two weeks of forecast and actual revenue per main category."""
    return forecast_revenue(read_history(spark, data_dir), cutoff)


def product_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return an embedding for each product seen in at least twenty sessions."""
    embeddings = embed_products(read_history(spark, data_dir))
    return write_parquet(embeddings, scratch_path(spark, "embeddings"))


def session_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for each session in the historical and live events."""
    return score_sessions(read_history_and_live(spark, data_dir))
