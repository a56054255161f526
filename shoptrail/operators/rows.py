"""Row-level deduplication, completeness checks and set operations.

Tables have no primary key, so rows are compared on all columns. Null equals null, NaN equals NaN,
-0.0 equals 0.0 and strings must match exactly. Every comparison is an aggregation, so duplicates
are combined map-side before the shuffle, no matter how many there are.
"""

from collections.abc import Callable, Sequence
from functools import reduce

import pyarrow
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StringType, StructType

from shoptrail.functions.faults import has_missing_value, missing_columns
from shoptrail.functions.text import blank_to_null, quote_identifier
from shoptrail.schemas import conform_to_schema

# A deduplication strategy. All strategies return the same rows but differ in physical layout.
Deduplicator = Callable[[DataFrame], DataFrame]


def deduplicate_rows(rows: DataFrame) -> DataFrame:
    """Remove duplicate rows, with no guarantee on partitioning or order."""
    return rows.distinct()


def literal_rows(
    spark: SparkSession, schema: StructType, rows: Sequence[tuple] = ()
) -> DataFrame:
    """Create a small or empty DataFrame inlined in the query plan, without a Python worker."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    table = pyarrow.Table.from_pylist(records, to_arrow_schema(schema))
    return spark.createDataFrame(table, schema)


def blanks_to_null(rows: DataFrame) -> DataFrame:
    """Replace blank strings with null in every string column."""
    string_columns = [
        field.name for field in rows.schema if isinstance(field.dataType, StringType)
    ]
    return rows.withColumns(
        {name: blank_to_null(F.col(quote_identifier(name))) for name in string_columns}
    )


def incomplete_rows(rows: DataFrame) -> DataFrame:
    """Return rows with a null in any column or NaN in a floating-point column, for any schema."""
    return rows.where(has_missing_value(rows.schema))


def explain_incomplete_rows(rows: DataFrame) -> DataFrame:
    """Return incomplete rows, listing their null or NaN columns in ``bad_columns``."""
    return incomplete_rows(rows).withColumn("bad_columns", missing_columns(rows.schema))


def set_union(first_df: DataFrame, *other_dfs: DataFrame) -> DataFrame:
    """Union the inputs by column name and deduplicate. Unexpected columns are rejected."""
    aligned_dfs = [conform_to_schema(df, first_df.schema) for df in other_dfs]
    return reduce(DataFrame.union, aligned_dfs, first_df).distinct()


def count_rows_by_side(**inputs: DataFrame) -> DataFrame:
    """Return each distinct row with one occurrence count column per named input.

    A single shuffle replaces a null-safe outer join and a deduplication of each input.
    """
    columns = [quote_identifier(name) for name in next(iter(inputs.values())).columns]
    tagged_dfs = [
        df.withColumn("_side", F.lit(index)) for index, df in enumerate(inputs.values())
    ]
    counts = [
        F.count_if(F.col("_side") == index).alias(name)
        for index, name in enumerate(inputs)
    ]
    return reduce(DataFrame.unionByName, tagged_dfs).groupBy(*columns).agg(*counts)


def find_new_rows(incoming_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return the distinct rows of ``incoming_df`` that are not in ``existing_df``."""
    counts_df = count_rows_by_side(_incoming=incoming_df, _stored=existing_df)
    return counts_df.where(F.col("_stored") == 0).drop("_incoming", "_stored")
