"""Boundary tests for the analytics reports, with hand-computed expected results."""

from datetime import date, timedelta

from shoptrail.analytics.customers import active_users, compute_rfm_scores
from shoptrail.analytics.journeys import (
    compute_funnel,
    find_abandoned_carts,
    views_before_purchases,
)
from shoptrail.analytics.prices import (
    estimate_cart_rate_elasticity,
    build_price_periods,
)
from shoptrail.analytics.revenue import classify_products_by_revenue
from tests.support import assert_rows, at, event, events

ONE_MICROSECOND = timedelta(microseconds=1)


def day(day_number: int):
    return at("2023-12-31") + timedelta(days=day_number)


def cart(time=day(1), **changes):
    return event(time, event_type="cart", **changes)


def purchase(time=day(1), **changes):
    return event(time, event_type="purchase", **changes)


def test_revenue_class_uses_preceding_cumulative_share(spark):
    prices = {4: 50.0, 3: 30.0, 2: 10.0, 1: 5.0, 5: 5.0}
    source_df = events(
        spark, *[purchase(product_id=n, price=price) for n, price in prices.items()]
    )
    assert_rows(
        classify_products_by_revenue(source_df).select(
            "position", "product_id", "revenue_class"
        ),
        [(1, 4, "A"), (2, 3, "A"), (3, 2, "B"), (4, 1, "B"), (5, 5, "C")],
    )


def test_rfm_assigns_same_monetary_score_for_equal_spend(spark):
    prices = [1.0, 2.0, 2.0, 2.0, 3.0]
    source_df = events(
        spark, *[purchase(day(n), user_id=n, price=p) for n, p in enumerate(prices)]
    )
    assert_rows(
        compute_rfm_scores(source_df).select(
            "recency_days", "r_score", "f_score", "m_score"
        ),
        [(4, 1, 1, 1), (3, 2, 1, 2), (2, 3, 1, 2), (1, 4, 1, 2), (0, 5, 1, 5)],
    )


def test_weekly_active_users_uses_trailing_seven_day_window(spark):
    source_df = events(spark, *[event(day(n), user_id=n) for n in (1, 7, 8)])
    assert_rows(
        active_users(source_df).select("event_day", "users_7d", "users_30d"),
        [(date(2024, 1, 1), 1, 1), (date(2024, 1, 7), 2, 2), (date(2024, 1, 8), 2, 3)],
    )


def test_reverting_to_previous_price_starts_new_period(spark):
    prices = [(1, 5.0), (2, 5.0), (3, 5.0), (3, 6.0), (4, -1.0), (5, 5.0)]
    periods_df = build_price_periods(
        events(spark, *[event(day(n), price=price) for n, price in prices])
    )
    assert_rows(
        periods_df.drop("product_id"),
        [
            (day(1), day(3), 5.0, None),
            (day(3), day(5), 6.0, 5.0),
            (day(5), None, 5.0, 6.0),
        ],
    )


def test_elasticity_is_minus_one_when_doubling_price_halves_cart_rate(spark):
    views = [
        event(user_id=user, price=price) for user in range(5) for price in (10.0, 20.0)
    ]
    source_df = events(spark, *views, cart(price=10.0), cart(price=30.0))
    assert_rows(estimate_cart_rate_elasticity(source_df), [("kitchen", 1, 2, -1.0)])


def test_funnel_steps_count_only_in_order(spark):
    sequences = [
        (event, cart, purchase),
        (event, purchase, cart),
        (cart, event, purchase),
        (cart,),
    ]
    rows = [
        step(day(n), user_id=user)
        for user, steps in enumerate(sequences)
        for n, step in enumerate(steps)
    ]
    assert_rows(compute_funnel(events(spark, *rows)), [("kitchen", 3, 2, 1, 1 / 3)])


def test_cart_recovery_window_includes_seven_day_boundary(spark):
    times = {1: day(8), 2: day(8) + ONE_MICROSECOND}
    purchases = [
        purchase(time, user_id=user, user_session=None) for user, time in times.items()
    ]
    source_df = events(
        spark, *purchases, *[cart(user_id=n) for n in (1, 2, 3)], purchase(user_id=3)
    )
    assert_rows(
        find_abandoned_carts(source_df).select("user_id", "recovered_at"),
        [(1, day(8)), (2, None)],
    )


def test_purchase_lookback_window_includes_both_bounds(spark):
    views = [
        event(time)
        for time in (day(1) - ONE_MICROSECOND, day(1), day(8), day(8) + ONE_MICROSECOND)
    ]
    source_df = events(spark, *views, purchase(day(8)), purchase(day(20)))
    assert_rows(
        views_before_purchases(source_df).drop("user_id", "product_id"),
        [(day(8), 2, day(1), day(8), 7 * 86_400), (day(20), 0, None, None, None)],
    )
