"""Parse directories of staged CSV extracts into typed events, separating out malformed lines.

Files are read as plain text, so large files can be split across tasks. The first pass extracts each
file's header; the second parses each line in the task that reads it.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructType

from shoptrail.files import Location
from shoptrail.functions.times import extract_date_from_name
from shoptrail.operators.rows import literal_rows
from shoptrail.operators.skew import salted_join
from shoptrail.schemas import EVENTS, schema_of
from shoptrail.session import materialize
from shoptrail.sources.csv_archive import (
    archived_name,
    first_body_line,
    restored_folder_name,
    unescape_path,
    strip_part_suffix,
)
from shoptrail.sources.csv_lines import parse_lines, with_layout

TEXT_OPTIONS = {
    "lineSep": "\n",
    "recursiveFileLookup": True,
    "ignoreCorruptFiles": False,
}


class StagedCsv:
    """Reader for subdirectories of CSV extracts. Daily ones are named ``extracted_data_DATE.csv``.

    Lines are split on line feeds and are not trimmed. Set ``crlf`` for files with Windows line
    endings to strip the trailing carriage return.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType = EVENTS,
        crlf: bool = False,
    ):
        self.spark = spark
        self.root = Location(spark, root)
        self.schema = schema
        self.crlf = crlf

    def folders(self, *names: str) -> list[Location]:
        """Return the existing subdirectories with the given names."""
        candidates = [
            self.root / subdir
            for name in names
            for subdir in (name, restored_folder_name(name))
        ]
        return [folder for folder in candidates if folder.exists()]

    def object_name(self) -> Column:
        """Return each line's file name relative to the root, for use on a text scan."""
        return strip_part_suffix(self._relative_name(F.col("_metadata.file_path")))

    def text(self, folders: Sequence[Location] = ()) -> DataFrame:
        """Read raw lines from the given subdirectories, or from the entire root by default."""
        paths = [folder.path for folder in folders or [self.root]]
        return self.spark.read.options(**TEXT_OPTIONS).text(paths)

    def read(self) -> DataFrame:
        """Read the valid lines of all files as events, each with its file's ``object_name``."""
        return self._good_rows(self._parse(self.text()))

    def read_batch(self, batch_date: date) -> DataFrame | None:
        """Read a run date's events, scanning only its directory. Return None if it is missing."""
        if not (folders := self.folders(_batch_name(batch_date))):
            return None
        events = self._good_rows(self._parse(self.text(folders)))
        return events.select(*self.schema.names, F.lit(batch_date).alias("batch_date"))

    def inventory(self, batch_dates: Sequence[date]) -> DataFrame:
        """Report batch presence, file count and event count for each run date."""
        dates = literal_rows(
            self.spark, schema_of(batch_date=DateType()), list(zip(batch_dates))
        )
        folders = self.folders(*map(_batch_name, batch_dates))
        zero = F.lit(0).cast("bigint")
        counts = dates.select("batch_date", zero.alias("files"), zero.alias("events"))
        if folders:
            counts_by_file = (
                self._parse(self.text(folders))
                .groupBy("object_name")
                .agg(F.count_if(F.col("reason").isNull()).alias("events"))
            )
            counts = counts.union(
                counts_by_file.select(
                    extract_date_from_name("object_name"), F.lit(1), "events"
                )
            )
        return counts.groupBy("batch_date").agg(
            (F.sum("files") > 0).alias("present"),
            F.sum("files").alias("file_count"),
            F.sum("events").alias("row_count"),
        )

    def triage(
        self, text_df: DataFrame, work_dir: str | None
    ) -> tuple[DataFrame, DataFrame]:
        """Parse whole files once and return their events and their numbered rejected lines.

        ``text_df`` is a text scan of files under the root. Both results are read from data
        materialized in ``work_dir``, or in scratch space if it is None.
        """
        rejected_text = F.when(F.col("reason").isNotNull(), F.col("line_text"))
        parse_results = self._parse(text_df, work_dir).withColumn(
            "line_text", rejected_text
        )
        parsed = materialize(parse_results, work_dir)
        return self._good_rows(parsed), _number_rejected_lines(parsed)

    def _good_rows(self, parsed: DataFrame) -> DataFrame:
        return parsed.filter("reason IS NULL").select("object_name", *self.schema.names)

    def _relative_name(self, uri: Column) -> Column:
        """Convert a file URI to a name relative to the root."""
        scheme_host_and_root = rf"\A[^/]*(//[^/]*)?/([^/]+/){{{self.root.depth()}}}"
        return archived_name(
            unescape_path(F.regexp_replace(uri, scheme_host_and_root, ""))
        )

    def _parse(self, text_df: DataFrame, work_dir: str | None = None) -> DataFrame:
        """Parse and validate every line. Headers are invalid, as column names fail type parsing."""
        value = F.col("value")
        line_text = F.regexp_replace(value, r"\r\z", "") if self.crlf else value
        lines = text_df.select(
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("split"),
            F.monotonically_increasing_id().alias("row"),
            line_text.alias("line_text"),
        )
        name = self._relative_name(F.col("file"))
        headers = (
            lines.filter("split = 0")
            .groupBy("file")
            .agg(F.min_by("line_text", "row").alias("header"))
            .withColumns(
                {
                    "object_name": strip_part_suffix(name),
                    "body_start": first_body_line(name),
                }
            )
        )
        layouts = materialize(with_layout(headers, self.schema), work_dir)
        return parse_lines(salted_join(lines, layouts, ["file"]), self.schema)


def _batch_name(batch_date: date) -> str:
    return f"extracted_data_{batch_date.isoformat()}.csv"


def _number_rejected_lines(parsed: DataFrame) -> DataFrame:
    """Number rejected lines using per-split line counts, which avoids sorting whole files."""
    cumulative_window = Window.partitionBy("file").orderBy("split")
    split_offsets = (
        parsed.groupBy("file", "split")
        .agg(F.min("row").alias("first_row"), F.count("*").alias("lines"))
        .withColumn(
            "lines_before", F.sum("lines").over(cumulative_window) - F.col("lines")
        )
    )
    return (
        parsed.filter("reason IS NOT NULL")
        .join(split_offsets, ["file", "split"])
        .withColumn("after_header", F.expr("lines_before + row - first_row"))
        .filter("after_header > 0")
        .withColumn("line_no", F.expr("body_start + after_header - 1"))
        .select("object_name", "line_no", "line_text", "reason")
    )
