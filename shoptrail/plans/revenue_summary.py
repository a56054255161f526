"""Daily revenue summary, maintained incrementally without rescanning the core table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, LongType, StringType

from shoptrail.datasets.extract import clean_source_rows
from shoptrail.datasets.transforms import build_core_rows
from shoptrail.functions.actions import has, is_sale
from shoptrail.functions.times import day_of
from shoptrail.schemas import EVENTS, conform_to_schema, schema_of
from shoptrail.warehouse.table import Table

_GROUP_KEYS = ("event_day", "main_category")
_SUMMARY_SCHEMA = schema_of(
    event_day=DateType(),
    main_category=StringType(),
    sales=LongType(),
    revenue=DoubleType(),
    sales_added=LongType(),
)


def _summarise(core_df: DataFrame) -> DataFrame:
    sales_df = core_df.filter(is_sale() & has("event_time")).distinct()
    return sales_df.groupBy(day_of().alias("event_day"), "main_category").agg(
        F.count("*").alias("sales"), F.sum("price").alias("revenue")
    )


class RevenueSummary:
    """Sales and revenue per day and main category.

    ``sales_added`` is the number of sales added by the most recent load.
    """

    def __init__(self, core_table: Table, path: str):
        self._core = core_table
        self.table = Table(core_table.spark, path, _SUMMARY_SCHEMA)

    def rebuild(self) -> None:
        """Recompute the summary from all distinct core rows.

        Complete any interrupted load before calling this.
        """
        self.table.replace(
            _summarise(self._core.read()).withColumn("sales_added", F.lit(0))
        )

    def load(self, source_df: DataFrame, load_id: str) -> None:
        """Merge events into the core table and add the newly inserted rows to the summary.

        Inserted rows are tagged with ``load_id``, so a retry can find them and count them exactly
        once. Each batch of events must have a unique ID.
        """
        batch_df = build_core_rows(
            clean_source_rows(conform_to_schema(source_df, EVENTS))
        )
        days = self._core.days_in(batch_df)
        self._core.merge(batch_df, days, load_id)

        def add_new_sales(existing_df: DataFrame) -> DataFrame:
            increment_df = _summarise(self._core.added_by(load_id, days))
            return (
                existing_df.withColumn("sales_added", F.lit(0))
                .unionByName(increment_df.withColumn("sales_added", F.col("sales")))
                .groupBy(*_GROUP_KEYS)
                .agg(
                    *[
                        F.sum(name).alias(name)
                        for name in ("sales", "revenue", "sales_added")
                    ]
                )
            )

        self.table.revise(load_id, add_new_sales)
