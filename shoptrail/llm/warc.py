"""Read and write WARC archives that store each payload once and record duplicates as revisits.

A *capture* has a ``capture_id`` (long), a ``url``, a ``date`` (text such as 2024-01-15T00:00:00Z),
an ``http_head`` (status line and headers, as bytes) and a ``payload``. Duplicate payloads are found
by shuffling headers by digest. Payloads themselves are never grouped.
"""

import posixpath
import re
import uuid
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, groupby

import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from shoptrail.files import Location
from shoptrail.llm.batches import SLICE_BYTES, ship_code
from shoptrail.llm.groups import with_group_aggregates
from shoptrail.llm.warc_records import (
    BLANK_LINE,
    format_capture,
    format_warcinfo,
    parse_capture,
    split_records,
)
from shoptrail.operators.skew import salted_join
from shoptrail.session import materialize, scratch_scope

UNKNOWN_DATE = "1970-01-01T00:00:00Z"

_RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "capture_id": pa.int64(),
        "url": pa.string(),
        "date": pa.string(),
        "http_head": pa.binary(),
        "payload_digest": pa.string(),
        "payload_bytes": pa.int64(),
        "intact": pa.bool_(),
    }
)


def _write_archive(
    folder_uri: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write a partition's records to a hidden temporary file, then move it to its final name.

    A failed task attempt leaves no visible file, and a retry overwrites the same records.
    """
    records = (record for batch in batches for record in batch.to_pylist())
    if (first := next(records, None)) is None:
        return
    filesystem, folder = pyarrow.fs.FileSystem.from_uri(
        re.sub("^s3[an]:", "s3:", folder_uri)
    )
    file_name = f"part-{TaskContext.get().partitionId():06d}.warc.gz"
    temp_path = posixpath.join(folder, f"_{uuid.uuid4().hex}")
    with filesystem.open_output_stream(temp_path, buffer_size=SLICE_BYTES) as stream:
        stream.write(format_warcinfo(file_name, first["header"]["date"]))
        count = 0
        for record in chain([first], records):
            stream.write(format_capture(**record))
            count += 1
    filesystem.move(temp_path, posixpath.join(folder, file_name))
    yield pa.record_batch({"archive": [file_name], "records": [count]})


def _find_duplicate_payloads(headers: DataFrame) -> DataFrame:
    """Return each ``header`` with a duplicated digest, and its group's first as ``original``."""
    numbered = materialize(
        headers.withColumn("serial", F.monotonically_increasing_id())
    )
    digests = numbered.withColumn("sha1", F.col("header.sha1"))
    grouped = with_group_aggregates(
        digests, ["sha1"], "serial", original=(F.min, "header")
    )
    return materialize(
        grouped.where("group_size > 1").select("header", "original").distinct()
    )


def write_archives(captures: DataFrame, path: str) -> DataFrame:
    """Write captures as ``.warc.gz`` files to a new folder and return each file's record count.

    Captures are deduplicated by SHA-1 digest: the one with the smallest id, then the earliest date,
    becomes a response and the rest become revisits. Record ids, digests and lengths are recomputed.
    A ``_SUCCESS`` marker is written on completion. Tasks access the folder through ``pyarrow.fs``.

    Nulls default to an empty payload, the URL ``about:blank``, the Unix epoch and a plain HTTP 200
    head. Null ids sort last. Spaces and control characters in URLs are percent-encoded. Duplicate
    rows are written once, other columns are ignored, and empty input produces no archives.
    """
    spark = captures.sparkSession
    payload = F.coalesce("payload", F.lit(b""))
    folder = Location(spark, path)
    if folder.any_entry():
        raise FileExistsError(path)
    header = F.struct(
        F.col("capture_id").isNull().alias("unnamed"),
        F.col("capture_id").cast("long").alias("capture_id"),
        F.coalesce("date", F.lit(UNKNOWN_DATE)).alias("date"),
        F.make_valid_utf8("url").alias("url"),
        "http_head",
        F.unhex(F.sha1(payload)).alias("sha1"),
        F.octet_length(payload).alias("bytes"),
    )
    prepared = captures.select(header.alias("header"), payload.alias("payload"))
    folder.make_folder()
    ship_code(spark)
    with scratch_scope(spark) as keep:
        duplicates = _find_duplicate_payloads(prepared.select("header"))
        unique = prepared.join(duplicates, "header", "left_anti")
        originals = prepared.join(
            duplicates.where("header = original"), "header", "left_semi"
        )
        responses = unique.union(originals.dropDuplicates(["header"]))
        records = responses.unionByName(duplicates.where("header <> original"), True)
        write_partition = partial(_write_archive, folder.uri())
        manifest = keep(
            records.mapInArrow(write_partition, "archive string, records long")
        )
    (folder / "_SUCCESS").create()
    return manifest


def _parse_archives(
    schema: pa.Schema, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    chunks = chain.from_iterable(zip(*batch.to_pydict().values()) for batch in batches)
    rows, buffered_bytes = [], 0
    for archive, archive_chunks in groupby(chunks, key=lambda chunk: chunk[0]):
        for fields, block in split_records(content for _, content in archive_chunks):
            if fields.get("warc-type") in ("response", "revisit"):
                rows.append(parse_capture(fields, block) | {"archive": archive})
                buffered_bytes += len(block) + sum(map(len, fields.values()))
            if buffered_bytes > SLICE_BYTES:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema)


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Read the response and revisit records in a folder of archives as captures with metadata.

    Adds ``archive``, ``record_id``, ``record_type``, ``payload_digest`` and, for responses,
    ``payload_bytes`` and ``intact`` (whether the payload matches the SHA-1 declared in its header).
    Each file is streamed by one task. The read fails on a corrupt file, or on an uncompressed file
    that Spark would split.
    """
    ship_code(spark)
    is_unsplit = F.col("_metadata.file_block_length") == F.col("_metadata.file_size")
    split_error = F.raise_error("an uncompressed archive is larger than one file split")
    chunks = spark.read.text(path, lineSep=BLANK_LINE.decode()).select(
        F.when(is_unsplit, F.col("_metadata.file_path"))
        .otherwise(split_error)
        .alias("archive"),
        F.col("value").cast("binary"),
    )
    schema = (
        _RECORD_SCHEMA.append(pa.field("payload", pa.binary()))
        if payloads
        else _RECORD_SCHEMA
    )
    return chunks.mapInArrow(
        partial(_parse_archives, schema), from_arrow_schema(schema)
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Join each revisit to the first response with the same digest, across all archives.

    The revisit gets that response's payload columns, and its ids as ``refers_to`` and
    ``refers_to_record``. These columns are null if no response matches.
    """
    records = materialize(records)
    payload_columns = [
        c for c in ("payload_bytes", "intact", "payload") if c in records.columns
    ]
    responses = records.where("record_type = 'response'")
    revisits = records.where("record_type = 'revisit'").drop(*payload_columns)
    ids = F.col("capture_id").alias("refers_to"), F.col("record_id").alias(
        "refers_to_record"
    )
    sort_key = F.struct(F.col("capture_id").isNull(), "capture_id", "date", "record_id")
    revisit_digests = materialize(revisits.select("payload_digest").distinct())
    originals = (
        salted_join(responses, revisit_digests, ["payload_digest"], "left_semi")
        .groupBy("payload_digest")
        .agg(F.min_by(F.struct(*ids, *payload_columns), sort_key).alias("original"))
        .select("payload_digest", "original.*")
    )
    resolved = salted_join(revisits, materialize(originals), ["payload_digest"], "left")
    return responses.unionByName(resolved, allowMissingColumns=True)


def deduplicate_archives(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Rewrite a folder of archives with each payload stored once, as ``write_archives`` does.

    Raises ``ValueError`` before writing anything if a revisit has no matching response.
    """
    with scratch_scope(spark) as keep:
        captures = resolve_revisits(read_archives(spark, source))
        if orphan := captures.where("payload IS NULL").select("record_id").first():
            raise ValueError(
                f"no response has the payload of revisit {orphan.record_id}"
            )
        return keep(write_archives(captures, target))
