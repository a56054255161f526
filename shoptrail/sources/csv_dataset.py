"""Read and write directories of CSV files with headers, with lossless round trips.

Nulls are written as empty fields and empty strings as ``""``. Whitespace, line breaks and
microseconds are preserved. For unvalidated CSV files from other producers, see ``staged_csv``.
"""

import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType, TimestampNTZType

from shoptrail.files import Location, with_safe_append
from shoptrail.functions.text import quote_identifier
from shoptrail.schemas import SchemaMismatch, schema_of

# Multiline CSV files are not splittable, so limit their size.
ROWS_PER_FILE = 1_000_000

_FORMAT = {
    "header": True,
    "lineSep": "\n",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_TIME_FORMATS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def _writer(rows: DataFrame) -> DataFrameWriter:
    return rows.write.options(
        **_FORMAT, **_TIME_FORMATS, maxRecordsPerFile=ROWS_PER_FILE
    )


def write_csv(rows: DataFrame, path: str) -> None:
    """Overwrite the entire dataset."""
    _writer(rows).csv(path, "overwrite")


def append_csv(rows: DataFrame, path: str) -> None:
    """Append rows in the dataset's column order. Raise ``SchemaMismatch`` if the columns differ."""
    spark = rows.sparkSession
    if existing_file := Location(spark, path).any_entry():
        header = (
            spark.read.options(**_FORMAT, multiLine=True)
            .csv(existing_file.path)
            .columns
        )
        if sorted(header) != sorted(rows.columns):
            raise SchemaMismatch(f"{path} has the columns {header}, not {rows.columns}")
        rows = rows.select(*map(quote_identifier, header))
    with_safe_append(_writer(rows)).csv(path)


def write_csv_chunks(chunks: Iterable[DataFrame], path: str) -> None:
    """Write a dataset in chunks: the first overwrites existing data and the rest are appended."""
    for index, chunk in enumerate(chunks):
        (append_csv if index else write_csv)(chunk, path)


def _parse_local_timestamp(text: Column) -> Column:
    """Parse a local timestamp, dropping any time zone suffix, which Spark's reader would reject."""
    error = F.when(
        text.isNotNull(), F.raise_error(F.format_string("'%s' is no time", text))
    )
    return F.coalesce(text.try_cast("timestamp_ntz"), error)


def read_csv(
    spark: SparkSession, path: str, schema: StructType | None = None, escape: str = '"'
) -> DataFrame:
    """Read a CSV dataset, failing on any header or value that does not match the schema.

    Without a schema, types are inferred in an extra pass over the files. Files written with
    Spark's default options need a backslash as ``escape``.
    """
    # Spark reads an unquoted empty field as its null token. The default token would also match
    # the empty string, so use a random one that cannot collide with stored values.
    reader = spark.read.options(
        **_FORMAT,
        multiLine=True,
        nullValue=uuid.uuid4().hex,
        enforceSchema=False,
        mode="FAILFAST",
    )
    if schema is None:
        return reader.csv(path, escape=escape, inferSchema=True)
    types = {field.name: field.dataType for field in schema}
    ntz_cols = [name for name in types if types[name] == TimestampNTZType()]
    df = reader.csv(
        path, schema_of(**types | dict.fromkeys(ntz_cols, StringType())), escape=escape
    )
    return df.withColumns(
        {
            name: _parse_local_timestamp(F.col(quote_identifier(name)))
            for name in ntz_cols
        }
    )
