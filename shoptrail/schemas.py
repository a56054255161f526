"""Schema definitions and validation for source and warehouse tables."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ByteType,
    DataType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from shoptrail.functions.text import quote_identifier


class SchemaMismatch(ValueError):
    """Raised when a DataFrame does not match the expected schema."""


def schema_of(**types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


def subset(schema: StructType, *names: str) -> StructType:
    """Return a schema containing only the named columns, in the given order."""
    return StructType([schema[name] for name in names])


EVENTS = schema_of(
    event_time=TimestampNTZType(),
    event_type=StringType(),
    product_id=LongType(),
    category_id=LongType(),
    category_code=StringType(),
    brand=StringType(),
    price=DoubleType(),
    user_id=LongType(),
    user_session=StringType(),
)
CORE = schema_of(
    event_time=TimestampNTZType(),
    event_type=StringType(),
    product_id=LongType(),
    category_id=LongType(),
    main_category=StringType(),
    sub_category=StringType(),
    subsub_category=StringType(),
    brand=StringType(),
    price=DoubleType(),
    user_id=LongType(),
    user_session=StringType(),
)
REVENUE = subset(
    CORE, "event_time", "product_id", "main_category", "sub_category", "brand", "price"
)
FREE_PRODUCTS = subset(EVENTS, "product_id", "brand", "price")
FEED = schema_of(
    feed_id=LongType(),
    received_at=TimestampNTZType(),
    user_id=LongType(),
    user_session=StringType(),
    event_time=TimestampNTZType(),
    event_type=StringType(),
    product_id=LongType(),
    category_id=LongType(),
    category_code=StringType(),
    brand=StringType(),
    price=DoubleType(),
    discount=FloatType(),
    referrer=StringType(),
)
FILE_LINES = schema_of(
    object_name=StringType(), line_no=LongType(), line_text=StringType()
)
OBJECT_LISTING = schema_of(
    object_name=StringType(), size_bytes=LongType(), last_modified=TimestampNTZType()
)

# Maps each expected type to the compatible types that databases commonly use instead.
_COMPATIBLE_TYPES = {
    LongType(): (ByteType, ShortType, IntegerType),
    DoubleType(): (FloatType, DecimalType),
    TimestampNTZType(): (TimestampType,),
}


def _is_compatible_type(actual: DataType, expected: DataType) -> bool:
    if expected == LongType() and isinstance(actual, DecimalType):
        return actual.scale == 0
    return isinstance(actual, _COMPATIBLE_TYPES.get(expected, ()))


def require_columns(df: DataFrame, names: Iterable[str]) -> None:
    """Raise ``SchemaMismatch`` if any of the named columns are missing."""
    actual_columns = set(df.columns)
    missing = [name for name in names if name not in actual_columns]
    if missing:
        raise SchemaMismatch(f"missing columns: {missing}")


def event_schema(source_df: DataFrame, extra_columns: bool = False) -> StructType:
    """Return the event schema, optionally extended with the source's extra columns."""
    extra_types = {
        f.name: f.dataType for f in source_df.schema if f.name not in EVENTS.names
    }
    return StructType([*EVENTS, *schema_of(**extra_types)]) if extra_columns else EVENTS


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Reorder and cast columns to match ``schema``, resolving them by name.

    Raises ``SchemaMismatch`` for missing columns, extra columns or incompatible types.
    Timezone-aware timestamps are converted using the session time zone.
    """
    dtypes = {field.name: field.dataType for field in df.schema}
    if sorted(df.columns) != sorted(schema.names):
        raise SchemaMismatch(f"expected columns {schema.names}, found {df.columns}")
    select_exprs = []
    for field in schema:
        name = quote_identifier(field.name)
        expected = field.dataType
        actual = dtypes[field.name]
        if actual.simpleString() == expected.simpleString():
            select_exprs.append(name)
        elif _is_compatible_type(actual, expected):
            select_exprs.append(f"CAST({name} AS {expected.simpleString()}) AS {name}")
        else:
            raise SchemaMismatch(
                f"column {field.name} is {actual.simpleString()}, not {expected.simpleString()}"
            )
    return df.selectExpr(*select_exprs)
