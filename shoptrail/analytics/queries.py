"""Query entry points that run the analytics reports on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.analytics import baskets, customers, journeys, prices, revenue
from shoptrail.sources.parquet import read_history, read_history_and_live


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales, revenue and buyers by day and category, with subtotals."""
    return revenue.compute_sales_rollup(read_history(spark, data_dir))


def top_brands_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten brands by revenue for each month and main category."""
    return revenue.rank_top_brands(read_history(spark, data_dir))


def revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue per main category, with seven-day totals and week-on-week growth."""
    return revenue.compute_daily_trend(read_history(spark, data_dir))


def product_revenue_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ABC classification of products by revenue."""
    return revenue.classify_products_by_revenue(read_history(spark, data_dir))


def free_product_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every product that was ever free, with the value of its free purchases."""
    return prices.summarise_free_products(read_history(spark, data_dir))


def price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's price validity periods from historical and live events."""
    return prices.build_price_periods(read_history_and_live(spark, data_dir))


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price elasticity of the add-to-cart rate per main category."""
    return prices.estimate_cart_rate_elasticity(read_history(spark, data_dir))


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recency, frequency and monetary (RFM) scores for every buyer."""
    return customers.compute_rfm_scores(read_history(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly retention rates for each cohort of new users."""
    return customers.compute_weekly_retention(read_history(spark, data_dir))


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact daily, weekly and monthly active users from historical and live events."""
    return customers.active_users(read_history_and_live(spark, data_dir))


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate historical events to one row per session."""
    return journeys.summarise_sessions(read_history(spark, data_dir))


def conversion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the view-to-cart-to-purchase funnel per main category."""
    return journeys.compute_funnel(read_history(spark, data_dir))


def abandoned_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return abandoned cart items, with the recovery time if purchased within a week."""
    return journeys.find_abandoned_carts(read_history(spark, data_dir))


def view_to_purchase_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each purchase's view count and time since first view, with a one-week lookback."""
    return journeys.views_before_purchases(read_history(spark, data_dir))


def bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five co-purchased products for each product."""
    return baskets.best_partners(read_history(spark, data_dir))


def frequent_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all frequent itemsets of products purchased in the same session."""
    return baskets.find_frequent_itemsets(read_history(spark, data_dir))


def approx_similar_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs viewed in largely the same sessions, such as product variants."""
    return baskets.find_similar_products(read_history(spark, data_dir))
