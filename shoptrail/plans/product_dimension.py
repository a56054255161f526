"""Product dimension (SCD Type 1) holding the latest known attributes of each product."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, TimestampNTZType

from shoptrail.datasets.extract import clean_source_rows
from shoptrail.functions.actions import has
from shoptrail.functions.prices import is_finite, normalise_zero
from shoptrail.schemas import EVENTS, schema_of
from shoptrail.warehouse.table import Table

ATTRIBUTES = ("category_id", "category_code", "brand", "price")

# Each attribute is stored with its event time, so late-arriving data never overwrites newer values.
_DIMENSION_SCHEMA = schema_of(
    product_id=LongType(),
    first_seen=TimestampNTZType(),
    last_seen=TimestampNTZType(),
    **{
        name: schema_of(seen_at=TimestampNTZType(), value=EVENTS[name].dataType)
        for name in ATTRIBUTES
    },
    change_type=StringType(),
)


def _to_product_updates(source: DataFrame) -> DataFrame:
    """Convert each event to a product update in the dimension's storage layout."""
    events_df = clean_source_rows(source.filter(has("product_id")))
    timestamped_attributes = [
        F.when(
            has(name),
            F.struct(F.col("event_time").alias("seen_at"), F.col(name).alias("value")),
        ).alias(name)
        for name in ATTRIBUTES
    ]
    return events_df.withColumn("price", F.when(is_finite(), normalise_zero())).select(
        "product_id",
        F.col("event_time").alias("first_seen"),
        F.col("event_time").alias("last_seen"),
        *timestamped_attributes,
    )


def _public_columns() -> list[Column]:
    attribute_values = [F.col(f"{name}.value").alias(name) for name in ATTRIBUTES]
    return [F.col("first_seen"), F.col("last_seen"), *attribute_values]


def _merge_product_updates(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    change_type = (
        F.when(F.col("before").isNull(), "inserted")
        .when(F.col("before") == F.struct(*_public_columns()), "unchanged")
        .otherwise("updated")
    )
    return (
        existing_df.withColumn("before", F.struct(*_public_columns()))
        .unionByName(updates_df, allowMissingColumns=True)
        .groupBy("product_id")
        .agg(
            F.min("first_seen").alias("first_seen"),
            *[F.max(name).alias(name) for name in ("last_seen", *ATTRIBUTES, "before")],
        )
        .withColumn("change_type", change_type)
        .drop("before")
    )


class ProductDimension:
    """Dimension with one row per product. Attribute upserts are idempotent and order-independent."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = Table(spark, path, _DIMENSION_SCHEMA)

    def upsert(self, source: DataFrame, load_id: str) -> None:
        """Upsert product attributes from events. Timestamp ties resolve to the greatest value."""
        self._table.revise(
            load_id,
            lambda existing_df: _merge_product_updates(
                existing_df, _to_product_updates(source)
            ),
        )

    def read(self) -> DataFrame:
        """Return all products, with the effect of the last upsert on each in ``change_type``."""
        return self._table.read().select(
            "product_id", *_public_columns(), "change_type"
        )
