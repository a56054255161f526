"""Quarantine table for CSV lines that failed to load, retained so that they can be fixed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DateType, StringType, StructType

from shoptrail.functions.times import extract_date_from_name
from shoptrail.schemas import FILE_LINES, schema_of
from shoptrail.warehouse.table import Table

_QUARANTINE_SCHEMA = StructType(
    [*FILE_LINES, *schema_of(reason=StringType(), batch_date=DateType())]
)


class Quarantine:
    """Rejected lines with their location and reason, partitioned by the date in the file name."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = Table(spark, path, _QUARANTINE_SCHEMA, partition_by="batch_date")

    def add(self, rejected: DataFrame) -> None:
        """Merge rejected lines into the quarantine. Re-adding a line does not duplicate it."""
        self._table.merge(
            rejected.withColumn("batch_date", extract_date_from_name("object_name"))
        )

    def read(self) -> DataFrame:
        """Return all quarantined lines."""
        return self._table.read().drop("batch_date")
