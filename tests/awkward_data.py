"""Builds data folders of synthetic rows with far more edge cases than the sample tables.

Low-cardinality keys and timestamps make ties, duplicates and exact boundary values common.
"""

import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow
import pyarrow.parquet
from pyspark.sql.pandas.types import to_arrow_schema

from shoptrail.schemas import CORE, EVENTS, FEED, FILE_LINES, OBJECT_LISTING

SCHEMAS = {
    "events_history": EVENTS,
    "events_live": EVENTS,
    "events_feed": FEED,
    "warehouse_core": CORE,
    "staged_lines": FILE_LINES,
    "warehouse_lines": FILE_LINES,
    "cache_objects": OBJECT_LISTING,
}

_DAYS = [
    "2023-12-25",
    "2023-12-31",
    "2024-01-01",
    "2024-01-08",
    "2024-01-13",
    "2024-01-15",
]
_LIVE_DAYS = ["2024-01-13", "2024-01-15", "2024-01-16"]
_SECONDS = [
    -1e-6,
    0,
    0,
    1e-6,
    2,
    4.000001,
    59.999999,
    60,
    1800,
    3600,
    3600.000001,
    5400.000002,
]
_VALUES = {
    "event_type": ["view"] * 5
    + ["cart", "purchase"] * 3
    + ["remove_from_cart", "VIEW", " ", None],
    "product_id": [1, 1, 1, 2, 3, 4, 5, 10, -7, 2**63 - 1, None],
    "category_id": [11_000_000_000_000_001, 11_000_000_000_000_002, None],
    "category_code": [
        "a.b.c",
        "a.b.c.d",
        "a.b",
        "a",
        "a..c",
        ".a",
        "é.x",
        " NAN .x",
        "",
        None,
    ],
    "brand": [
        "acme",
        "ACME",
        "acme ",
        "\N{ROCKET}",
        "\N{FULLWIDTH YEN SIGN}",
        "007",
        "",
        None,
    ],
    "price": [
        9.99,
        9.99,
        9.99,
        20.0,
        20.0,
        0.05,
        999.0,
        0.0,
        -0.0,
        -5.0,
        math.nan,
        math.inf,
        None,
    ],
    "user_id": [1] * 12 + [2, 3, 4, 5, 6, 7, -8, None],
    "user_session": ["s1", "s1", "s2", "S2", "s3", "  ", None],
}

# Synthetic CSV lines, deliberately malformed for the tests.
_HEADER = ",".join(EVENTS.names)
_LINE = "2024-01-15T10:11:12.000Z,view,1,2,a.b,{},{},3,s1"
CSV_FILES = {
    "extracted_data_2024-01-16.csv/part 0+%.csv": [
        _HEADER,
        _LINE.format("007", "1.5"),
        _LINE.format("007", "1.5"),
        _LINE.format(r'"a \"b\", c\\"', "0"),
        _LINE.format('" "', "NaN"),
        _LINE.format("x\ry", "-1e2"),
        _LINE.format('"' + "long," * 5_000 + '"', ""),
        ",,,,,,,,",
        "",
        _HEADER,
        _LINE.format('"open', "1"),
        _LINE.format("x", "12,99"),
        _LINE.format("x", " 1"),
        _LINE.format("x", "Infinity"),
        _LINE.format("x", "1").replace("01-15", "02-30"),
        _LINE.format("x", "1").replace(",3,", f",{2**63},"),
        _LINE.format("x", "1").replace(",3,", f",{-(2**63)},"),
    ],
    "extracted_data_2024-01-16.csv/reordered.csv": [
        ",".join(["channel", *reversed(EVENTS.names)]),
        "web,s2,+4,2.,null,a,2,1,cart,2024-03-10T02:30:00.500Z",
    ],
    "extracted_data_2024-01-12.csv/no-brand.csv": [
        _HEADER.replace("brand,", ""),
        "2024-01-11T10:11:12.000Z,view,1,2,a.b,1.5,3,s1",
    ],
    "extracted_data_2024-01-13.csv/header-only.csv": [_HEADER],
    "h_extracted_data.csv/part-0.csv": [_HEADER, _LINE.format("007", "1.5")],
}
_CORE_LINE = '2024-01-15T10:11:12.000Z,view,1,2,{},"",c,acme,1.5,3,s1'
WAREHOUSE_FILES = {
    "core_data.csv/part-0": [
        ",".join(CORE.names),
        *map(_CORE_LINE.format, ["a", "a", "nan", ","]),
    ],
    "core_data.csv/_temporary/0/part-1": [
        ",".join(CORE.names),
        _CORE_LINE.format("unfinished"),
    ],
    "free_product_data.csv/part-0": [
        "price,x,brand,product_id",
        "0,,a,1",
        "-0.0,x,a,1",
        "0,,,1.5",
    ],
    "free_product_data.csv/part-1": ["product_id,price", "2,0"],
    "error_values.csv/part-0": [_HEADER, ",,,,,,,,", _HEADER],
    "ml_data.csv/part-0": [",".join(CORE.names), _CORE_LINE.format("stale")],
}
_OBJECT_NAMES = [
    "core_data_2024-01-16.csv/a",
    "core_data_2023-12-17.csv/a",
    "core_data_2023-12-18.csv/a",
    "core_data_2024-01-17.csv/a",
    "core_data_2024-13-45_2024-01-01.csv/a",
    "job12024-01-107/a",
    "0000-01-01/a",
    "0001-01-01/a",
    "h_core_data.csv/a",
]


def _events(rng: random.Random, days: list[str], count: int) -> list[dict]:
    times = [
        datetime.fromisoformat(day) + timedelta(seconds=s)
        for day in days
        for s in _SECONDS
    ]
    values = {"event_time": [*times, None], **_VALUES}
    rows = [
        {name: rng.choice(pool) for name, pool in values.items()} for _ in range(count)
    ]
    rows += rng.choices(rows, k=count // 5)
    return rng.sample(rows, len(rows))


def _core_row(row: dict) -> dict:
    levels = (row["category_code"] or "unknown.unknown.unknown").split(".")
    return row | dict(zip(["main_category", "sub_category", "subsub_category"], levels))


def _to_archive_rows(files: dict[str, list[str]]) -> list[dict]:
    return [
        {"object_name": name, "line_no": line_no, "line_text": line}
        for name, lines in files.items()
        for line_no, line in reversed(list(enumerate(lines, 1)))
    ]


def write_folder(folder: Path, **tables: list[dict]) -> str:
    """Write a data folder. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        table = pyarrow.Table.from_pylist(tables.get(name, []), to_arrow_schema(schema))
        pyarrow.parquet.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def write_edge_case_folder(folder: Path, seed: int = 1) -> str:
    """Write a data folder in which every table is small and full of edge cases."""
    rng = random.Random(seed)
    history = _events(rng, _DAYS, 900)
    live = _events(rng, _LIVE_DAYS, 300) + history[:30]
    delays = [
        timedelta(hours=h, minutes=11, microseconds=m)
        for h in (-1, 9, 33)
        for m in (0, 1)
    ]
    feed = [
        row
        | {
            "feed_id": feed_id,
            "received_at": (row["event_time"] or datetime(2024, 1, 15))
            + rng.choice(delays),
            "discount": rng.choice([0.25, math.nan, None]),
            "referrer": rng.choice(["", "home", None]),
        }
        for feed_id, row in enumerate(_events(rng, _LIVE_DAYS, 200))
    ]
    existing_rows = [
        row
        for row in live[:100] + history[:100]
        if "01-13" not in str(row["event_time"])
    ]
    return write_folder(
        folder,
        events_history=history,
        events_live=live,
        events_feed=feed,
        warehouse_core=[_core_row(row) for row in existing_rows * 2],
        staged_lines=_to_archive_rows(CSV_FILES),
        warehouse_lines=_to_archive_rows(WAREHOUSE_FILES),
        cache_objects=[
            {
                "object_name": name,
                "size_bytes": 1,
                "last_modified": datetime(2024, 1, 1),
            }
            for name in _OBJECT_NAMES
        ],
    )
