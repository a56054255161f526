"""Test reports on a small synthetic dataset against hand-computed results and schemas."""

import math
from datetime import date

import pytest

from shoptrail.analytics import queries as analytics
from shoptrail.quality import queries as quality
from shoptrail.schemas import EVENTS
from shoptrail.sketches import queries as sketches
from shoptrail.sources import queries as sources
from shoptrail.warehouse import queries as warehouse
from tests.awkward_data import write_folder
from tests.support import assert_rows, at, event

MON = date(2024, 1, 1)
TUE = date(2024, 1, 2)
NEXT_MON = date(2024, 1, 8)
CATEGORY_LEVELS = {
    "main_category": "kitchen",
    "sub_category": "cookware",
    "subsub_category": "pans",
}


def row(time, **overrides):
    return dict(zip(EVENTS.names, event(time, **overrides))) | CATEGORY_LEVELS


def make_purchase_row(time, **overrides):
    return row(time, event_type="purchase", **overrides)


@pytest.fixture(scope="module")
def check(spark, tmp_path_factory):
    history = [
        row("2024-01-01 09:00", product_id=2, price=0.0),
        make_purchase_row("2024-01-01 10:00"),
        make_purchase_row("2024-01-01 10:00"),
        make_purchase_row(
            "2024-01-01 11:00",
            user_id=2,
            brand=" ",
            price=30.0,
            category_code="kitchen",
        ),
        make_purchase_row("2024-01-02 10:00", brand="zeta", price=0.0),
        row("2024-01-08 10:00", user_id=2, user_session="s2", price=math.nan),
    ]
    live = [
        make_purchase_row("2024-01-08 12:00", user_id=user) for user in (1, 1, 2, 3)
    ]
    core = [
        history[1],
        *live[:2],
        row("2024-01-08 13:00", user_id=4),
        row(None, user_id=5),
    ]
    arrivals = [
        (1, "01 10:00:05"),
        (1, "03 00:00"),
        (2, "02 09:11"),
        (3, "02 09:11:01"),
    ]
    feed = [
        row("2024-01-01 10:00", user_id=user)
        | {"feed_id": n, "received_at": at(f"2024-01-{time}")}
        for n, (user, time) in enumerate(arrivals)
    ]
    lines = [
        "id,cost,when,note",
        "1,2,2024-01-15T10:11:12.000Z,",
        '-2,2.5,," "',
        "short,line",
    ]
    object_names = [
        "h_core_data.csv/a",
        "h_other.csv/a",
        *[f"x_2024-01-{n}/a" for n in (16, 10, 17)],
    ]
    data_dir = write_folder(
        tmp_path_factory.mktemp("worked"),
        events_history=history,
        events_live=live,
        events_feed=feed,
        warehouse_core=core,
        staged_lines=[
            {"object_name": "f", "line_no": n, "line_text": text}
            for n, text in enumerate(lines, 1)
        ],
        cache_objects=[
            {"object_name": name, "size_bytes": n, "last_modified": at(f"2024-01-0{n}")}
            for n, name in enumerate(object_names, 1)
        ],
    )

    def assert_query_result(query, expected_schema, expected_rows):
        result_df = query(spark, data_dir)
        assert [
            " ".join(column) for column in result_df.dtypes
        ] == expected_schema.split(", ")
        assert_rows(result_df, expected_rows)

    return assert_query_result


def test_revenue_rollup(check):
    monday_totals = (2, 40.0, 2)
    tuesday_totals = (1, 0.0, 1)
    check(
        analytics.revenue_rollup,
        "depth int, event_day date, main_category string, sub_category string, sales bigint, "
        "revenue double, buyers bigint",
        [
            (0, None, None, None, 3, 40.0, 2),
            (1, MON, None, None, *monday_totals),
            (2, MON, "kitchen", None, *monday_totals),
            (3, MON, "kitchen", "cookware", 1, 10.0, 1),
            (3, MON, "kitchen", None, 1, 30.0, 1),
            (1, TUE, None, None, *tuesday_totals),
            (2, TUE, "kitchen", None, *tuesday_totals),
            (3, TUE, "kitchen", "cookware", *tuesday_totals),
        ],
    )


def test_top_brands_by_category(check):
    check(
        analytics.top_brands_by_category,
        "month_start date, main_category string, position int, brand string, sales bigint, "
        "revenue_cents bigint, share double",
        [
            (MON, "kitchen", 1, "acme", 1, 1000, 0.25),
            (MON, "kitchen", 2, "zeta", 1, 0, 0.0),
        ],
    )


def test_revenue_trend(check):
    check(
        analytics.revenue_trend,
        "main_category string, event_day date, day_cents bigint, week_cents bigint, "
        "total_cents bigint, growth double",
        [
            ("kitchen", MON, 4000, 4000, 4000, None),
            ("kitchen", TUE, 0, 4000, 4000, None),
        ],
    )


def test_cohort_retention(check):
    check(
        analytics.cohort_retention,
        "cohort_week date, week_offset int, active_users bigint, cohort_size bigint, "
        "retention double",
        [(MON, 0, 2, 2, 1.0), (MON, 1, 1, 2, 0.5)],
    )


def test_session_summary(check):
    check(
        analytics.session_summary,
        "user_id bigint, user_session string, started_at timestamp_ntz, ended_at timestamp_ntz, "
        "event_count bigint, views bigint, carts bigint, removals bigint, purchases bigint, "
        "product_count bigint, first_product bigint, revenue double",
        [
            (
                1,
                "s1",
                at("2024-01-01 09:00"),
                at("2024-01-02 10:00"),
                3,
                1,
                0,
                0,
                2,
                2,
                2,
                10.0,
            ),
            (2, "s1", *[at("2024-01-01 11:00")] * 2, 1, 0, 0, 0, 1, 1, 1, 30.0),
            (2, "s2", *[at("2024-01-08 10:00")] * 2, 1, 1, 0, 0, 0, 1, 1, 0.0),
        ],
    )


def test_free_product_report(check):
    check(
        analytics.free_product_report,
        "product_id bigint, free_events bigint, free_purchases bigint, first_free timestamp_ntz, "
        "last_free timestamp_ntz, usual_price double, value_given double",
        [
            (1, 1, 1, *[at("2024-01-02 10:00")] * 2, 10.0, 10.0),
            (2, 1, 0, *[at("2024-01-01 09:00")] * 2, None, None),
        ],
    )


def test_error_profile(check):
    row_counts = {MON: 4, TUE: 1, NEXT_MON: 1}
    expected = {
        (day, name): (0, 0, 0, 1) for day in row_counts for name in EVENTS.names
    }
    expected |= {
        (MON, name): (0, 0, 0, 2) for name in ("event_type", "product_id", "user_id")
    }
    expected |= {(MON, name): (0, 0, 0, 3) for name in ("event_time", "price")}
    expected |= {(MON, "category_code"): (0, 0, 0, 2), (MON, "brand"): (0, 1, 0, 1)}
    expected[NEXT_MON, "price"] = (0, 0, 1, 0)
    check(
        quality.error_profile,
        "event_day date, column_name string, row_count bigint, null_count bigint, "
        "blank_count bigint, nan_count bigint, distinct_count bigint",
        [
            (day, name, row_counts[day], *stats)
            for (day, name), stats in expected.items()
        ],
    )


def test_late_arrival_report(check):
    check(
        quality.late_arrival_report,
        "event_day date, event_count bigint, delivery_count bigint, missed_count bigint, "
        "median_delay double, p99_delay double, max_delay double",
        [(MON, 3, 4, 1, 83_460.0, 83_461.0, 83_461.0)],
    )


def test_source_warehouse_reconciliation(check):
    check(
        warehouse.source_warehouse_reconciliation,
        "event_day date, matched bigint, source_only bigint, warehouse_only bigint, "
        "surplus_copies bigint",
        [(MON, 0, 0, 1, 0), (NEXT_MON, 1, 2, 1, 1)],
    )


def test_refresh_loss_preview(check):
    check(
        lambda *args: warehouse.refresh_loss_preview(*args).select(
            "user_id", "in_live"
        ),
        "user_id bigint, in_live boolean",
        [(1, True), (4, False), (5, False)],
    )


def test_revenue_merge_undercount(check):
    check(
        warehouse.revenue_merge_undercount,
        "event_day date, sales bigint, revenue double, merged_sales bigint, merged_revenue double, "
        "lost_sales bigint",
        [(NEXT_MON, 3, 30.0, 1, 10.0, 2)],
    )


def test_csv_schema_inference(check):
    expected_columns = [
        ("id", "bigint", 2),
        ("cost", "double", 2),
        ("when", "timestamp", 1),
    ]
    expected_columns.append(("note", "string", 0))
    check(
        sources.csv_schema_inference,
        "object_name string, position int, column_name string, inferred_type string, "
        "value_count bigint",
        [
            ("f", position, *column)
            for position, column in enumerate(expected_columns, 1)
        ],
    )


def test_approx_heavy_hitters(check):
    products = [(1, 9), (2, 1)]
    users = [(1, 6), (2, 3), (3, 1)]
    check(
        sketches.approx_heavy_hitters,
        "key_column string, key_value bigint, row_count bigint",
        [("product_id", *entry) for entry in products]
        + [("user_id", *entry) for entry in users],
    )


def test_backfill_cleanup(check):
    check(
        warehouse.backfill_cleanup,
        "object_name string, size_bytes bigint, last_modified timestamp_ntz",
        [("h_core_data.csv/a", 1, at("2024-01-01"))],
    )


def test_staging_usage(check):
    check(
        warehouse.staging_usage,
        "dataset string, fate string, object_count bigint, total_bytes bigint, "
        "oldest_change timestamp_ntz",
        [
            ("h_core_data.csv", "after_backfill", 1, 1, at("2024-01-01")),
            ("h_other.csv", "orphaned", 1, 2, at("2024-01-02")),
            ("x_#-#-#", "expired", 2, 7, at("2024-01-03")),
            ("x_#-#-#", "expires_later", 1, 5, at("2024-01-05")),
        ],
    )
