"""Daily column profiling for event tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

from shoptrail.functions.faults import is_floating
from shoptrail.functions.text import is_blank, quote_identifier
from shoptrail.functions.times import day_of

_DEFECTS = ("null", "blank", "nan")


def _build_profile_struct(field: StructField) -> Column:
    """Build a struct of the column name, defect type (if any) and value cast to string."""
    value = F.col(quote_identifier(field.name))
    defect = F.when(value.isNull(), "null")
    if isinstance(field.dataType, StringType):
        defect = defect.when(is_blank(value), "blank")
    if is_floating(field):
        defect = defect.when(F.isnan(value), "nan")
        value = value + 0.0
    return F.struct(
        F.lit(field.name).alias("column_name"),
        defect.alias("defect"),
        value.cast("string").alias("text"),
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return row, null, blank, NaN and exact distinct counts per event day and column.

    The distinct count excludes nulls, blanks and NaNs.
    """
    frequency = F.col("count")
    defect = F.col("defect")
    defect_counts = [
        F.sum(F.when(defect == name, frequency).otherwise(0)).alias(f"{name}_count")
        for name in _DEFECTS
    ]
    return (
        df.select(
            day_of().alias("event_day"),
            F.inline(F.array(*map(_build_profile_struct, df.schema))),
        )
        .groupBy("event_day", "column_name", "defect", "text")
        .count()
        .groupBy("event_day", "column_name")
        .agg(
            F.sum(frequency).alias("row_count"),
            *defect_counts,
            F.count_if(defect.isNull()).alias("distinct_count"),
        )
    )
