"""Validation and type inference for DataFrames of raw CSV lines.

Every file starts with a header, which may list the required columns in any order and include extra
ones. Records never span lines. An invalid line gets the first rejection reason that applies:

``header``  its file is missing a required column
``shape``   it has an unclosed quote, or its field count differs from the header's
``value``   a field cannot be parsed as its column's type
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructType,
    TimestampNTZType,
)

from shoptrail.functions.csv_fields import split_fields, parse_value
from shoptrail.functions.faults import any_of
from shoptrail.functions.text import blank_to_null
from shoptrail.operators.skew import salted_join
from shoptrail.schemas import EVENTS, FILE_LINES
from shoptrail.session import materialize

# Candidate types for inference, narrowest first.
_INFERRED_TYPES = {
    "bigint": LongType(),
    "double": DoubleType(),
    "timestamp": TimestampNTZType(),
}


def with_layout(files: DataFrame, schema: StructType = EVENTS) -> DataFrame:
    """Replace ``header`` with its field count (``width``) and schema column indexes (``places``)."""
    positions = [
        F.expr(f"int(array_position(names, '{name}')) - 1") for name in schema.names
    ]
    return (
        files.withColumn("names", split_fields(F.col("header")))
        .withColumns({"width": F.array_size("names"), "places": F.array(*positions)})
        .drop("header", "names")
    )


def parse_lines(lines: DataFrame, schema: StructType = EVENTS) -> DataFrame:
    """Add the schema's typed columns and a rejection ``reason``, which is null for valid lines.

    The input must have ``line_text`` and the file layout columns from ``with_layout``.
    """
    names = schema.names
    passthrough_cols = [
        name for name in lines.columns if name not in ("width", "places")
    ]
    raw_cols = {
        f"raw_{name}": F.expr(f"get(fields, places[{i}])")
        for i, name in enumerate(names)
    }
    text_cols = {f"text_{name}": blank_to_null(F.col(f"raw_{name}")) for name in names}
    parsed_cols = {
        f.name: parse_value(F.col(f"text_{f.name}"), f.dataType) for f in schema
    }
    non_string_cols = [field.name for field in schema if field.dataType != StringType()]
    parse_errors = [
        F.expr(f"text_{name} IS NOT NULL AND {name} IS NULL")
        for name in non_string_cols
    ]
    reason = (
        F.when(F.col("width").isNull() | F.array_contains("places", -1), "header")
        .when(~F.array_size("fields").eqNullSafe(F.col("width")), "shape")
        .when(any_of(parse_errors), "value")
    )
    # The generator blocks predicate pushdown. Without it, each downstream filter would be
    # rewritten in terms of the raw line and split it again for every column it references.
    parse_result = F.inline(F.array(F.struct(*names, reason.alias("reason"))))
    return (
        lines.withColumn("fields", split_fields(F.col("line_text")))
        .withColumns(raw_cols)
        .withColumns(text_cols)
        .withColumns(parsed_cols)
        .select(*passthrough_cols, parse_result)
    )


def _extract_headers(lines: DataFrame) -> DataFrame:
    first_lines = lines.groupBy("object_name").agg(
        F.min("line_no").alias("header_no"),
        F.min_by("line_text", "line_no").alias("header"),
    )
    return materialize(first_lines)


def _extract_body_lines(lines: DataFrame, headers: DataFrame) -> DataFrame:
    return salted_join(lines, headers, ["object_name"]).filter("line_no > header_no")


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that cannot be parsed as events, each with its rejection ``reason``."""
    parsed = parse_lines(
        _extract_body_lines(lines, with_layout(_extract_headers(lines)))
    )
    return parsed.filter("reason IS NOT NULL").select(*FILE_LINES.names, "reason")


def infer_column_types(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values of each column in each file.

    Lines that fail the ``shape`` check are ignored. Columns with no values default to ``string``.
    """
    headers = _extract_headers(lines).withColumn("names", split_fields(F.col("header")))
    widths = headers.select(
        "object_name", "header_no", F.array_size("names").alias("width")
    )
    well_formed_fields = F.when(
        F.array_size("fields") == F.col("width"), F.col("fields")
    )
    parsable_counts = [
        F.count(parse_value(F.col("text"), data_type)).alias(f"fits_{name}")
        for name, data_type in _INFERRED_TYPES.items()
    ]
    counts = (
        _extract_body_lines(lines, widths)
        .withColumn("fields", split_fields(F.col("line_text")))
        .select("object_name", F.posexplode(well_formed_fields).alias("place", "raw"))
        .withColumn("text", blank_to_null(F.col("raw")))
        .groupBy("object_name", "place")
        .agg(F.count("text").alias("value_count"), *parsable_counts)
    )
    compatible_types = [
        F.when(F.expr(f"value_count > 0 AND fits_{name} = value_count"), name)
        for name in _INFERRED_TYPES
    ]
    return (
        headers.select(
            "object_name", F.posexplode("names").alias("place", "column_name")
        )
        .join(counts, ["object_name", "place"], "left")
        .select(
            "object_name",
            (F.col("place") + 1).alias("position"),
            "column_name",
            F.coalesce(*compatible_types, F.lit("string")).alias("inferred_type"),
            F.coalesce("value_count", F.lit(0)).alias("value_count"),
        )
    )
