"""Column expressions that parse a CSV line into typed fields.

Spark's CSV reader matches columns by position and parses permissively. Staged extracts require
matching columns by name and strictly validating every line.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DoubleType,
    LongType,
    StringType,
    TimestampNTZType,
)

# Possessive quantifiers keep matching linear and avoid stack overflows on very long fields.
_FIELD_PATTERN = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"|[^,"]*+'
_VALID_LINE_PATTERN = rf"(?s)\A(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN}))*+\z"

# Required format for each type. A cast alone would also accept padding and other formats.
_TYPE_PATTERNS = {
    LongType(): r"[+-]?\d++",
    DoubleType(): r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?|NaN",
    TimestampNTZType(): r"(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{3}Z",
}


def _unquote(field: Column) -> Column:
    unquoted = field.substr(F.lit(2), F.length(field) - 2)
    unescaped = F.regexp_replace(unquoted, r'\\(["\\])', "$1")
    return F.when(field.startswith('"'), unescaped).otherwise(field)


def split_fields(line: Column) -> Column:
    """Split a line into unquoted, unescaped fields; null if a quote is unclosed or misplaced."""
    fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(f"(?s),({_FIELD_PATTERN})")
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(_VALID_LINE_PATTERN), F.transform(fields, _unquote)
    )


def parse_value(text: Column, data_type: DataType) -> Column:
    """Parse a field as ``data_type``, returning null for invalid values."""
    if data_type == StringType():
        return text
    return F.when(
        text.rlike(rf"\A(?:{_TYPE_PATTERNS[data_type]})\z"), text.try_cast(data_type)
    )
