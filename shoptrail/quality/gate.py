"""Quality gate that publishes a day's events only if the day passes validation."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType

from shoptrail.datasets.extract import deduplicate_events
from shoptrail.functions.actions import has
from shoptrail.functions.prices import is_valid_price
from shoptrail.functions.times import day_of
from shoptrail.schemas import EVENTS, conform_to_schema, schema_of
from shoptrail.session import run_concurrently, materialize, temporary_folder
from shoptrail.warehouse.table import Table, cluster_by_day

PRIOR_DAYS = 7
MAX_INVALID_PERCENT = 10
MIN_VOLUME_PERCENT = 50

_VERDICT_SCHEMA = schema_of(
    event_day=DateType(),
    event_count=LongType(),
    invalid_count=LongType(),
    prior_count=LongType(),
    verdict=StringType(),
)


def evaluate_daily_quality(
    events_df: DataFrame, prior_verdicts_df: DataFrame
) -> DataFrame:
    """Return a quality verdict for each day of already deduplicated events.

    A day is ``invalid`` if over 10% of its events lack a product, user, session or valid price,
    and ``low_volume`` if its event count is below 50% of the previous seven days' average.
    ``prior_verdicts_df`` supplies event counts for days not in ``events_df``.
    """
    is_valid = has("product_id", "user_id", "user_session", "price") & is_valid_price()
    daily_df = events_df.groupBy(day_of().alias("day")).agg(
        F.count("*").alias("events"), F.count_if(~is_valid).alias("invalid")
    )
    history_df = prior_verdicts_df.selectExpr(
        "event_day AS day", "event_count AS events"
    )
    daily_df = daily_df.unionByName(
        history_df.join(daily_df, "day", "left_anti"), allowMissingColumns=True
    )
    is_same_day = F.col("days_later") == 0
    count = F.col("event_count")
    verdict = (
        F.when(F.col("invalid_count") * 100 > count * MAX_INVALID_PERCENT, "invalid")
        .when(
            count * PRIOR_DAYS * 100 < F.col("prior_count") * MIN_VOLUME_PERCENT,
            "low_volume",
        )
        .otherwise("pass")
    )
    return (
        daily_df.withColumn(
            "days_later", F.explode(F.sequence(F.lit(0), F.lit(PRIOR_DAYS)))
        )
        .groupBy(F.date_add("day", "days_later").alias("event_day"))
        .agg(
            F.max(F.when(is_same_day, F.col("events"))).alias("event_count"),
            F.max(F.when(is_same_day, F.col("invalid"))).alias("invalid_count"),
            F.sum(F.when(is_same_day, 0).otherwise(F.col("events"))).alias(
                "prior_count"
            ),
        )
        .filter(has("invalid_count"))
        .withColumn("verdict", verdict)
    )


class QualityGate:
    """Routes events to a published or quarantine table and records each day's verdict."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.published = Table(
            spark, f"{root}/published", EVENTS, partition_by="event_time"
        )
        self.held = Table(
            spark, f"{root}/quarantine", EVENTS, partition_by="event_time"
        )
        self.verdicts = Table(spark, f"{root}/verdicts", _VERDICT_SCHEMA)

    def run(self, source_df: DataFrame) -> None:
        """Validate each day in the source and either publish or quarantine all of its events."""
        self.verdicts.complete_revision()
        with temporary_folder(self.spark, "gate") as temp_dir:
            deduplicated_df = deduplicate_events(conform_to_schema(source_df, EVENTS))
            events_df = materialize(cluster_by_day(deduplicated_df), temp_dir)
            verdicts_df = materialize(
                evaluate_daily_quality(events_df, self.verdicts.read()), temp_dir
            )
            verdicts = dict(verdicts_df.select("event_day", "verdict").collect())
            is_failed_day = day_of().isin(
                [day for day, verdict in verdicts.items() if verdict != "pass"]
            )

            def overwrite_partitions(table: Table, df: DataFrame) -> None:
                table.replace_days(df, verdicts.keys(), clustered=True)

            def upsert(existing_df: DataFrame) -> DataFrame:
                return existing_df.join(
                    verdicts_df, "event_day", "left_anti"
                ).unionByName(verdicts_df)

            run_concurrently(
                self.spark,
                [
                    lambda: overwrite_partitions(
                        self.published, events_df.filter(~is_failed_day)
                    ),
                    lambda: overwrite_partitions(
                        self.held, events_df.filter(is_failed_day)
                    ),
                    lambda: self.verdicts.revise(uuid.uuid4().hex, upsert),
                ],
            )
