"""Round-trip tests for CSV datasets."""

import math
from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shoptrail.schemas import CORE, EVENTS, SchemaMismatch
from shoptrail.sources.csv_dataset import (
    append_csv,
    read_csv,
    write_csv,
    write_csv_chunks,
)
from tests.support import assert_rows, data_files, event, events

EDGE_CASE_STRINGS = [
    "",
    " ",
    " a ",
    "null",
    "NaN",
    r"\N",
    "007",
    '"',
    '""',
    "\\",
    '\\"',
    ",",
    "#",
    "\0",
]
LINE_BREAKS = [
    "\n",
    "\r",
    "\r\n",
    "a\r\nb",
    "a\n\nb",
    "\N{LINE SEPARATOR}",
    "\N{BYTE ORDER MARK}a",
]


def test_edge_case_values_round_trip(spark, tmp_path):
    rows = [
        event(brand=text, user_session=text)
        for text in [None, *EDGE_CASE_STRINGS, *LINE_BREAKS]
    ]
    rows += [
        event(price=price)
        for price in (math.nan, math.inf, -math.inf, 5e-324, 0.1 + 0.2)
    ]
    rows += [
        event("2024-03-10 02:30:00.000001", user_id=-(2**63)),
        (None,) * len(EVENTS),
    ]
    write_csv(events(spark, *rows), str(tmp_path))
    assert_rows(read_csv(spark, str(tmp_path), EVENTS), rows)


text_strategy = st.none() | st.text() | st.text('",\\\r\n a')
times = st.none() | st.datetimes(datetime(1900, 1, 1))


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.tuples(times, text_strategy, text_strategy, st.none() | st.floats()),
        min_size=40,
    )
)
def test_arbitrary_values_round_trip(spark, tmp_path_factory, values):
    path = str(tmp_path_factory.mktemp("csv"))
    rows = [
        event(time, brand=brand, user_session=session, price=price)
        for time, brand, session, price in values
    ]
    write_csv(events(spark, *rows), path)
    assert_rows(read_csv(spark, path, EVENTS), rows)


def test_first_chunk_overwrites_and_later_chunks_append(spark, tmp_path):
    path = str(tmp_path)
    chunk_df = events(spark, event())
    write_csv(spark.range(3), path)
    write_csv_chunks([chunk_df, chunk_df.select(*reversed(chunk_df.columns))], path)
    files_before = data_files(path)
    append_csv(chunk_df, path)
    assert_rows(read_csv(spark, path, EVENTS), [event()] * 3)
    assert files_before < data_files(path)


def test_append_and_read_reject_mismatched_columns(spark, tmp_path):
    path, df = str(tmp_path), events(spark, event())
    write_csv(df, path)
    with pytest.raises(SchemaMismatch):
        append_csv(df.drop("brand"), path)
    with pytest.raises(Exception, match="header"):
        read_csv(spark, path, CORE).collect()


def test_types_are_inferred_without_a_schema(spark, tmp_path):
    write_csv(events(spark, event(), event(price=None)), str(tmp_path))
    types = dict(read_csv(spark, str(tmp_path)).dtypes)
    assert (types["category_id"], types["price"], types["brand"]) == (
        "bigint",
        "double",
        "string",
    )
