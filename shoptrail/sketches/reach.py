"""Estimate distinct users per category over any date range from stored HyperLogLog sketches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DateType, StringType

from shoptrail.datasets.extract import clean_source_rows
from shoptrail.functions.actions import has
from shoptrail.functions.categories import main_category
from shoptrail.functions.times import day_of, week_of
from shoptrail.schemas import schema_of
from shoptrail.warehouse.table import Table

# 2^14 registers: at most 16 KB per sketch, for a standard error of 0.8%.
LOG_REGISTERS = 14

_SKETCH_SCHEMA = schema_of(
    event_day=DateType(), main_category=StringType(), users=BinaryType()
)


class UserReach:
    """Stores one HyperLogLog sketch per day and main category. Adding users is idempotent."""

    def __init__(self, spark: SparkSession, path: str):
        self.sketches = Table(spark, path, _SKETCH_SCHEMA)

    def add(self, source_df: DataFrame, load_id: str) -> None:
        """Merge the users from a batch of events into the stored sketches."""
        new_sketches_df = (
            clean_source_rows(source_df.filter(has("user_id")))
            .groupBy(
                day_of().alias("event_day"), main_category().alias("main_category")
            )
            .agg(F.hll_sketch_agg("user_id", LOG_REGISTERS).alias("users"))
        )

        def merge_sketches(existing_df: DataFrame) -> DataFrame:
            grouped = existing_df.union(new_sketches_df).groupBy(
                "event_day", "main_category"
            )
            return grouped.agg(F.hll_union_agg("users").alias("users"))

        self.sketches.revise(load_id, merge_sketches)

    def estimates(self) -> DataFrame:
        """Estimate distinct users per category at ``day``, ``week`` and ``all`` grain.

        Reads only the stored sketches.
        """
        periods = "stack(3, 'day', event_day, 'week', week, 'all', NULL) AS (grain, period_start)"
        return (
            self.sketches.read()
            .withColumn("week", week_of("event_day"))
            .selectExpr(periods, "main_category", "users")
            .groupBy("grain", "period_start", "main_category")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("users")).alias("user_count"))
        )
