"""Column expressions that detect missing values in rows of any schema."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructField, StructType

from shoptrail.functions.text import quote_identifier


def is_floating(field: StructField) -> bool:
    """Return whether the field has a floating-point type and can therefore hold NaN."""
    return isinstance(field.dataType, FloatType | DoubleType)


def is_missing(field: StructField) -> Column:
    """Return true where the column is null or, for floating-point types, NaN."""
    value = F.col(quote_identifier(field.name))
    return value.isNull() | F.isnan(value) if is_floating(field) else value.isNull()


def any_of(conditions: list[Column]) -> Column:
    """Combine conditions with OR in a balanced tree that stays shallow for wide tables."""
    if len(conditions) < 2:
        return conditions[0] if conditions else F.lit(False)
    middle = len(conditions) // 2
    return any_of(conditions[:middle]) | any_of(conditions[middle:])


def has_missing_value(schema: StructType) -> Column:
    """Return true for rows with a missing value in any column."""
    return any_of([is_missing(field) for field in schema])


def missing_columns(schema: StructType) -> Column:
    """Return the comma-separated names of each row's null or NaN columns, in schema order."""
    return F.concat_ws(
        ",", *[F.when(is_missing(field), field.name) for field in schema]
    )
