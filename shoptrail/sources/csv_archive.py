"""Restore CSV files from an archive of lines.

The object ``FOLDER/FILE`` is written to ``folder=FOLDER/file=%2FFILE``. Using Spark's partition
layout avoids renaming files and prevents any name from being treated as a hidden file.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.files import with_safe_append

# Each file is written by a single task, so longer files are split into parts, each with the header.
LINES_PER_PART = 1_000_000
_PART_SUFFIX = ".from-line-"
_PART_PATTERN = r"\.from-line-(\d+)\z"
_STORED_PATH = r"(?s)\Afolder=([^/]*)/file=([^/]*)/[^/]*\z"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_BYTE_ORDER_MARK = "\ufeff"


def restored_folder_name(name: str) -> str:
    """Return the partition directory name for a folder whose name needs no escaping."""
    return f"folder={name}"


def unescape_path(path: Column) -> Column:
    """Decode a percent-encoded path without converting plus signs to spaces."""
    return F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))


def archived_name(path: Column) -> Column:
    """Map a restored file's root-relative path to its object name; other paths are unchanged."""
    name = F.replace(
        F.regexp_replace(path, _STORED_PATH, "$1$2"), F.lit(_NULL_PARTITION)
    )
    return F.when(path.rlike(_STORED_PATH), unescape_path(name)).otherwise(path)


def strip_part_suffix(file_name: Column) -> Column:
    """Remove the part suffix, if present, to recover the original file name."""
    return F.regexp_replace(file_name, _PART_PATTERN, "")


def first_body_line(file_name: Column) -> Column:
    """Return the original line number of the first line after this file's or part's header."""
    return F.coalesce(
        F.regexp_extract(file_name, _PART_PATTERN, 1).try_cast("bigint"), F.lit(2)
    )


def _lines_by_file(lines_df: DataFrame, lines_per_part: int) -> DataFrame:
    """Return the output lines, partitioned by ``folder`` and ``file`` and sorted by line number."""
    start = F.col("start")
    parts_df = lines_df.withColumn(
        "start", F.expr(f"line_no - pmod(line_no - 1, {lines_per_part})")
    )
    later_starts = F.array_remove(F.collect_set(start), F.min(start))
    repeated_headers_df = (
        parts_df.groupBy("object_name")
        .agg(
            F.min_by("line_text", "line_no").alias("line_text"),
            later_starts.alias("starts"),
        )
        .select("object_name", "line_text", F.explode("starts").alias("start"))
    )
    part_name = F.concat_ws(_PART_SUFFIX, "object_name", F.when(start != 1, start))
    folder, file = (
        F.regexp_extract(part_name, "(?s)([^/]*)(.*)", group) for group in (1, 2)
    )
    # Readers strip one leading byte order mark (BOM), so add another if the header starts with one.
    text = F.col("line_text")
    bom = F.lit(_BYTE_ORDER_MARK)
    header_has_bom = (F.coalesce("line_no", F.lit(1)) == 1) & text.startswith(bom)
    return (
        parts_df.unionByName(repeated_headers_df, allowMissingColumns=True)
        .withColumns({"folder": folder, "file": file})
        .withColumn(
            "line_text", F.when(header_has_bom, F.concat(bom, text)).otherwise(text)
        )
        .repartition("folder", "file")
        .sortWithinPartitions("folder", "file", F.asc_nulls_first("line_no"))
        .select("folder", "file", "line_text")
    )


def restore_files(
    lines_df: DataFrame, root: str, lines_per_part: int = LINES_PER_PART
) -> None:
    """Write each archived object as a file under ``root`` for ``StagedCsv`` to read."""
    names_df = lines_df.select("object_name")
    if unsafe_row := names_df.filter(
        F.array_contains(F.split("object_name", "/"), "..")
    ).first():
        raise ValueError(f"cannot restore a file named {unsafe_row.object_name!r}")
    writer = _lines_by_file(lines_df, lines_per_part).write.partitionBy(
        "folder", "file"
    )
    with_safe_append(writer).option("maxRecordsPerFile", 0).text(root)
