"""Distribution statistics: approximate price quantiles and heavy hitters."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.datasets.extract import deduplicate_events
from shoptrail.functions.actions import has
from shoptrail.functions.categories import main_category
from shoptrail.functions.prices import is_positive
from shoptrail.session import run_concurrently


def price_quantiles(
    source_df: DataFrame,
    percentiles: Sequence[int] = (5, 25, 50, 75, 95, 99),
    accuracy: int = 5_000,
) -> DataFrame:
    """Estimate price percentiles per main category, with rank error at most ``1 / accuracy``."""
    probabilities = [percentile / 100 for percentile in percentiles]
    return (
        deduplicate_events(source_df.filter(is_positive()))
        .groupBy(main_category().alias("main_category"))
        .agg(
            F.count("*").alias("event_count"),
            F.percentile_approx("price", probabilities, accuracy).alias("prices"),
        )
        .select("*", F.posexplode("prices").alias("place", "price"))
        .withColumn("percent", F.get(F.lit(list(percentiles)), "place"))
        .select("main_category", "percent", "event_count", "price")
    )


def _column_heavy_hitters(rows: DataFrame, column: str, one_in: int) -> DataFrame:
    values_df = rows.filter(has(column)).select(F.col(column).alias("key_value"))
    (candidates,) = values_df.stat.freqItems(["key_value"], 1 / (2 * one_in)).first()
    candidate_key = F.when(F.col("key_value").isin(candidates), F.col("key_value"))
    return (
        values_df.groupBy(candidate_key.alias("key_value"))
        .agg(F.count("*").alias("row_count"))
        .agg(
            F.sum("row_count").alias("total"),
            F.collect_list(F.struct("*")).alias("counts"),
        )
        .select("total", F.inline("counts"))
        .filter(has("key_value") & (F.col("row_count") * one_in >= F.col("total")))
        .select(F.lit(column).alias("key_column"), "key_value", "row_count")
    )


def heavy_hitters(
    rows: DataFrame,
    columns: Sequence[str] = ("product_id", "user_id"),
    one_in: int = 200,
) -> DataFrame:
    """Return values found in at least ``1 / one_in`` of a column's non-null rows, with counts.

    A frequent-items sketch of ``2 * one_in`` entries finds candidates with no false negatives. A
    second scan counts only those candidates, so neither pass shuffles the long tail of rare values.
    """
    actions = [
        partial(_column_heavy_hitters, rows, column, one_in) for column in columns
    ]
    return reduce(DataFrame.union, run_concurrently(rows.sparkSession, actions))
