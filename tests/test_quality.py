"""Boundary cases for the data quality checks, with hand-computed expected results."""

import math
from datetime import date, timedelta

from shoptrail.quality.catalog import find_conflicting_attributes, find_mispriced_events
from shoptrail.quality.gaps import forward_fill_attributes
from shoptrail.quality.gate import QualityGate
from shoptrail.quality.traffic import find_double_fires, find_burst_users
from tests.support import assert_rows, at, event, events

# Window partitions are split into time bands, and midnight is one of the band boundaries.
BEFORE_BAND_BOUNDARY = at("2024-01-14 23:59:59")


def timestamp_at_offset(seconds: float):
    return BEFORE_BAND_BOUNDARY + timedelta(seconds=seconds)


def test_consecutive_double_fires_are_detected_across_band_boundary(spark):
    events_df = events(
        spark,
        *[event(timestamp_at_offset(seconds)) for seconds in (0, 0, 2, 4, 6.000001)]
    )
    double_fires_df = find_double_fires(events_df).select("event_time", "previous_time")
    assert_rows(
        double_fires_df,
        [
            (timestamp_at_offset(2), timestamp_at_offset(0)),
            (timestamp_at_offset(4), timestamp_at_offset(2)),
        ],
    )


def test_burst_window_includes_start_and_excludes_end(spark):
    rows = [
        event(timestamp_at_offset(0), user_id=user, product_id=n)
        for user in (1, 2)
        for n in range(19)
    ]
    rows += [
        event(timestamp_at_offset(59.999999), user_id=1),
        event(timestamp_at_offset(60), user_id=2),
    ]
    assert_rows(find_burst_users(events(spark, *rows, *rows)), [(1, 20, 20, 19, 0)])


def test_forward_fill_uses_only_earlier_events(spark):
    events_df = events(
        spark,
        event(timestamp_at_offset(0), brand=None, price=5.0),
        event(timestamp_at_offset(10), brand="a", price=7.0),
        event(timestamp_at_offset(10), brand="b", price=6.0),
        event(timestamp_at_offset(20), brand=" ", price=math.nan),
        event(timestamp_at_offset(20), brand=None, product_id=None),
        event(timestamp_at_offset(30), brand="c"),
    )
    assert_rows(
        forward_fill_attributes(events_df).select(
            "event_time", "brand", "price", "filled_count"
        ),
        [
            (timestamp_at_offset(0), None, 5.0, 0),
            (timestamp_at_offset(20), "b", 7.0, 2),
            (timestamp_at_offset(20), None, 10.0, 0),
        ],
    )


def test_price_off_by_exactly_10x_is_not_an_outlier(spark):
    prices = [-1.0, 0.0, 0.99, 1.0, 10.0, 11.0, 100.0, 100.01, math.inf]
    mispriced_df = find_mispriced_events(
        events(spark, *[event(price=price) for price in prices])
    )
    assert_rows(
        mispriced_df.select("price", "usual_price", "reason"),
        [(-1.0, 10.0, "negative"), (0.99, 10.0, "low"), (100.01, 10.0, "high")],
    )


def test_duplicate_events_do_not_affect_most_frequent_brand(spark):
    events_df = events(
        spark, event(brand="b"), event(brand="b"), event(brand="B"), event(brand="")
    )
    assert_rows(find_conflicting_attributes(events_df), [(1, "brand", 2, 2, "B", 1)])


def test_quality_gate_compares_daily_volume_with_earlier_runs(spark, tmp_path):
    gate = QualityGate(spark, str(tmp_path))
    gate.run(events(spark, *[event("2024-01-08", user_id=user) for user in range(15)]))
    gate.run(events(spark, event("2024-01-15"), event("2024-01-16")))
    assert_rows(
        gate.verdicts.read(),
        [
            (date(2024, 1, 8), 15, 0, 0, "pass"),
            (date(2024, 1, 15), 1, 0, 15, "low_volume"),
            (date(2024, 1, 16), 1, 0, 1, "pass"),
        ],
    )


def test_quality_gate_releases_corrected_day_from_quarantine(spark, tmp_path):
    gate = QualityGate(spark, str(tmp_path))
    valid_event = event("2024-01-14 12:00")
    gate.run(events(spark, valid_event, event(), event(price=None)))
    assert_rows(gate.published.read(), [valid_event])
    assert_rows(gate.held.read(), [event(), event(price=None)])
    gate.run(events(spark, valid_event, event()))
    assert_rows(gate.published.read(), [valid_event, event()])
    assert gate.held.read().isEmpty()
