"""Tests for reading staged CSV files. All malformed lines are synthetic test data."""

import gzip
import math
import re
from datetime import date
from urllib.parse import unquote

import pytest

from shoptrail.operators.rows import literal_rows
from shoptrail.plans.csv_load import load_staged_csv
from shoptrail.schemas import EVENTS, FILE_LINES
from shoptrail.session import override_settings
from shoptrail.sources.csv_archive import restore_files
from shoptrail.sources.csv_lines import rejected_lines
from shoptrail.sources.staged_csv import StagedCsv
from tests.awkward_data import CSV_FILES
from tests.support import assert_rows, at, data_files

HEADER = ",".join(EVENTS.names)
LINE = "2024-01-15T10:11:12.000Z,view,1,2,a.b,acme,1.5,3,s1"
EVENT = (at("2024-01-15 10:11:12"), "view", 1, 2, "a.b", "acme", 1.5, 3, "s1")
RUN_DATE = date(2024, 1, 16)


@pytest.fixture
def lines(spark):
    rows = [
        (name, *line)
        for name, file_lines in CSV_FILES.items()
        for line in enumerate(file_lines, 1)
    ]
    return literal_rows(spark, FILE_LINES, rows)


@pytest.fixture
def tiny_splits(spark):
    with override_settings(spark, {"spark.sql.files.maxPartitionBytes": "400"}):
        yield


def test_files_are_restored_byte_for_byte(lines, tmp_path):
    restore_files(lines, str(tmp_path))
    restored = {
        unquote(
            re.sub("folder=|/file=", "", str(file.parent.relative_to(tmp_path)))
        ): file
        for file in data_files(tmp_path)
    }
    assert restored.keys() == CSV_FILES.keys()
    for name, file_lines in CSV_FILES.items():
        assert restored[name].read_bytes().decode() == "\n".join(file_lines) + "\n"
    assert not list(tmp_path.glob("_*/"))


def test_restore_rejects_path_traversal(spark, tmp_path):
    with pytest.raises(ValueError, match="cannot restore"):
        restore_files(
            literal_rows(spark, FILE_LINES, [("../x", 1, "a")]), str(tmp_path / "root")
        )


def test_valid_lines_preserve_string_and_numeric_values(spark, lines, tmp_path):
    restore_files(lines, str(tmp_path))
    batch_df = StagedCsv(spark, str(tmp_path)).read_batch(RUN_DATE)
    assert_rows(
        batch_df.select("brand", "price", "user_id"),
        [
            ("007", 1.5, 3),
            ("007", 1.5, 3),
            ('a "b", c\\', 0.0, 3),
            (None, math.nan, 3),
            ("x\ry", -100.0, 3),
            ("long," * 5_000, None, 3),
            (None, None, None),
            ("x", 1.0, -(2**63)),
            ("null", 2.0, 4),
        ],
    )


def test_line_numbers_are_preserved_across_splits_and_part_files(
    spark, lines, tmp_path, tiny_splits
):
    restore_files(lines, str(tmp_path / "files"), lines_per_part=12)
    staged_csv = StagedCsv(spark, str(tmp_path / "files"))
    valid_df, rejected_df = staged_csv.triage(staged_csv.text(), str(tmp_path / "work"))
    assert_rows(rejected_df, rejected_lines(lines))
    assert_rows(
        rejected_df.groupBy("reason").count(),
        [("header", 1), ("shape", 3), ("value", 5)],
    )
    assert valid_df.count() + rejected_df.count() + len(CSV_FILES) == lines.count()


def test_read_batch_does_not_open_other_batches(spark, tmp_path):
    contents = {
        "extracted_data_2024-01-16.csv/windows.csv": f"{HEADER}\r\n{LINE}\r\n".encode(),
        "extracted_data_2024-01-16.csv/packed.csv.gz": gzip.compress(
            f"{HEADER}\n{LINE}".encode()
        ),
        "extracted_data_2024-01-15.csv/broken.csv.gz": b"not what its name says",
    }
    for name, content in contents.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(content)
    staged_csv = StagedCsv(spark, str(tmp_path), crlf=True)
    assert_rows(staged_csv.read_batch(RUN_DATE), [(*EVENT, RUN_DATE)] * 2)
    assert staged_csv.read_batch(date(2024, 1, 14)) is None
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        staged_csv.inventory([date(2024, 1, 15)]).collect()


def test_csv_load_is_idempotent(spark, lines, warehouse, tmp_path):
    restore_files(lines, str(tmp_path / "files"))
    for _ in range(2):
        load_staged_csv(StagedCsv(spark, str(tmp_path / "files")), warehouse)
    assert list(warehouse.row_counts().values()) == [7, 7, 1, 2, 0]
    assert_rows(warehouse.quarantine.read(), rejected_lines(lines))


def test_files_and_line_tables_agree_on_carriage_returns_boms_and_unusual_paths(
    spark, tmp_path
):
    reordered_header = HEADER.replace("user_id,user_session", "user_session,user_id")
    contents = {
        "a/return": [HEADER, f"{LINE}\r"],
        "a/id": [reordered_header, LINE.replace("3,s1", "s1,3\r")],
        "a/marked": [f"\ufeff{HEADER}", LINE],
        **{
            name: [HEADER, LINE]
            for name in ("a/_late", "_a/.b//c", "bare", "/rooted", "a=1/%41")
        },
    }
    rows = [
        (name, *line)
        for name, file_lines in contents.items()
        for line in enumerate(file_lines, 1)
    ]
    archive_df = literal_rows(spark, FILE_LINES, rows)
    restore_files(archive_df, str(tmp_path))
    staged_csv = StagedCsv(spark, str(tmp_path))
    valid_df, rejected_df = staged_csv.triage(staged_csv.text(), None)
    expected = [("a/return", "s1\r")] + [(name, "s1") for name in list(contents)[3:]]
    assert_rows(valid_df.select("object_name", "user_session"), expected)
    assert_rows(
        rejected_df["object_name", "reason"],
        [("a/id", "value"), ("a/marked", "header")],
    )
    assert_rows(rejected_df, rejected_lines(archive_df))
