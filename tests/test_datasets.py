"""Unit tests for extraction and the five dataset transforms, using hand-written rows."""

import math
from datetime import date

import pytest
from pyspark.sql import functions as F

from shoptrail.datasets.extract import extract_day, extract_history
from shoptrail.datasets.transforms import (
    build_core_rows,
    build_free_product_rows,
    build_ml_rows,
    build_revenue_rows,
)
from shoptrail.functions.categories import LEVELS
from shoptrail.operators.rows import explain_incomplete_rows, incomplete_rows, set_union
from shoptrail.schemas import EVENTS, SchemaMismatch, conform_to_schema
from tests.support import assert_rows, event, events

RUN_DATE = date(2024, 1, 16)
MIDNIGHT_BOUNDARY_TIMESTAMPS = [
    "2024-01-14 23:59:59.999999",
    "2024-01-15 00:00:00",
    "2024-01-15 00:00:00.000001",
    "2024-01-15 23:59:59.5",
    "2024-01-16 00:00:00",
    None,
]


def test_extract_history_ends_at_start_of_previous_day_inclusive(spark):
    source_df = events(spark, *map(event, MIDNIGHT_BOUNDARY_TIMESTAMPS))
    assert_rows(
        extract_history(source_df, RUN_DATE),
        map(event, MIDNIGHT_BOUNDARY_TIMESTAMPS[:2]),
    )


def test_extract_day_uses_half_open_interval(spark):
    source_df = events(spark, *map(event, MIDNIGHT_BOUNDARY_TIMESTAMPS))
    assert_rows(
        extract_day(source_df, RUN_DATE), map(event, MIDNIGHT_BOUNDARY_TIMESTAMPS[1:4])
    )


def test_extraction_deduplicates_blanks_nans_and_zeros_but_preserves_other_text(spark):
    brands = [None, "", "  ", "\t", "a", "A", "a "]
    prices = [math.nan, math.nan, 0.0, -0.0]
    source_df = events(
        spark, *[event(brand=b) for b in brands], *[event(price=p) for p in prices]
    )
    brand_rows = [event(brand=brand) for brand in (None, "\t", "a", "A", "a ")]
    assert_rows(
        extract_day(source_df, RUN_DATE),
        [*brand_rows, event(price=math.nan), event(price=0.0)],
    )


def test_category_code_splits_into_three_levels(spark):
    expected = {
        "a.b.c": ("a", "b", "c"),
        "a.b": ("a", "b", None),
        " A": (" A", None, None),
        "a.b.c.d.e": ("a", "b", "c"),
        "a..c": ("a", "", "c"),
        "a.": ("a", "", None),
        None: ("unknown", "unknown", "unknown"),
    }
    core_df = build_core_rows(
        events(spark, *[event(category_code=code, brand=code) for code in expected])
    )
    assert {
        row[0]: row[1:] for row in core_df.select("brand", *LEVELS).collect()
    } == expected


def test_rows_are_routed_to_the_right_datasets(spark):
    cases = {
        "complete": {},
        "zero": {"price": 0.0},
        "minus zero": {"price": -0.0},
        "negative": {"price": -1.0},
        "infinite": {"price": math.inf},
        "nan price": {"price": math.nan},
        "no price": {"price": None},
        "free, no brand": {"price": 0.0, "brand": None},
        "no product": {"product_id": None},
        "nan category": {"category_code": "NaN.x"},
    }
    source_df = events(
        spark,
        *[event(user_session=name, **overrides) for name, overrides in cases.items()]
    )

    def collect_case_names(df):
        return {row.user_session for row in df.collect()}

    error_cases = {"nan price", "no price", "free, no brand", "no product"}
    assert collect_case_names(incomplete_rows(source_df)) == error_cases
    assert collect_case_names(build_ml_rows(build_core_rows(source_df))) == set(
        cases
    ) - {"nan category"}
    assert_rows(
        build_free_product_rows(source_df),
        [(1, "acme", 0.0), (1, "acme", 0.0), (1, None, 0.0)],
    )
    assert build_revenue_rows(build_core_rows(source_df)).count() == len(cases)


def test_ml_rows_exclude_only_categories_that_parse_as_nan(spark):
    nan_codes = ["nan", "NAN", " nAn\t", "+NaN", "-NaN", "\nNaN\n"]
    valid_codes = [
        "-nan",
        "nanotech",
        "na n",
        "\N{NO-BREAK SPACE}nan",
        "inf",
        "unknown",
    ]
    source_df = events(
        spark, *[event(category_code=code) for code in nan_codes + valid_codes]
    )
    assert_rows(
        build_ml_rows(build_core_rows(source_df)).select("main_category"),
        zip(valid_codes),
    )


def test_null_and_nan_columns_are_reported_for_any_schema(spark):
    df = spark.sql("""
        SELECT * FROM VALUES (1, float('NaN'), 'NaN', NULL), (2, float('inf'), '', array(1))
        AS t(id, `unit.price`, `odd``name`, tags)
        """)
    errors_df = explain_incomplete_rows(df).select("id", "bad_columns")
    assert_rows(errors_df, [(1, "unit.price,tags")])


def test_union_matches_columns_by_name_and_rejects_schema_mismatch(spark):
    df = events(spark, event(), event(brand=""), event(brand=None))
    assert_rows(set_union(df, df.select(*reversed(df.columns))), df)
    with pytest.raises(SchemaMismatch):
        set_union(df, df.withColumnRenamed("brand", "maker"))


def test_conform_to_schema_casts_common_database_types(spark):
    expected_df = events(spark, event())
    db_types = {"user_id": "int", "price": "decimal(10,2)", "event_time": "timestamp"}
    source_df = expected_df.withColumns(
        {name: F.col(name).cast(dtype) for name, dtype in db_types.items()}
    )
    assert conform_to_schema(source_df, EVENTS).dtypes == expected_df.dtypes
    assert_rows(conform_to_schema(source_df, EVENTS), expected_df)


def test_mismatched_columns_and_types_are_rejected(spark):
    df = events(spark, event())
    wrong_type_df = df.withColumn("category_id", F.col("category_id").cast("double"))
    for source_df in (
        df.drop("brand"),
        df.withColumn("channel", F.lit("web")),
        wrong_type_df,
    ):
        with pytest.raises(SchemaMismatch):
            extract_day(source_df, RUN_DATE)
    with pytest.raises(SchemaMismatch):
        build_core_rows(df.drop("category_code"))
    with pytest.raises(SchemaMismatch):
        build_revenue_rows(df)
