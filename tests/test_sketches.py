"""Sketch estimates match the exact results within their error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from shoptrail.definitions import with_shared_views
from shoptrail.sketches.queries import approx_distinct_users, approx_price_quantiles
from shoptrail.sketches.reach import UserReach
from tests.support import connect_duckdb

EXACT_USERS_SQL = """
SELECT unnest([('day', event_day), ('week', date_trunc('week', event_day)::DATE), ('all', NULL)]),
       main_category, user_id
FROM history WHERE user_id IS NOT NULL
"""
SORTED_PRICES_SQL = """
SELECT main_category, list(price ORDER BY price) FROM history
WHERE isfinite(price) AND price > 0 GROUP BY ALL
"""


def test_user_estimates_are_close_to_exact_counts(spark, folder):
    exact_users = {}
    for period, category, user in (
        connect_duckdb(folder).sql(with_shared_views(EXACT_USERS_SQL)).fetchall()
    ):
        exact_users.setdefault((*period, category), set()).add(user)
    estimates = {
        row[:3]: row.user_count
        for row in approx_distinct_users(spark, folder).collect()
    }
    assert estimates == pytest.approx(
        {key: len(users) for key, users in exact_users.items()}, 0.03, 1
    )


def test_sketches_stay_small_and_deduplicate_users_across_loads(spark, tmp_path):
    reach = UserReach(spark, str(tmp_path / "reach"))
    for start_id in (0, 100_000):
        users_df = spark.range(start_id, start_id + 200_000).selectExpr(
            "id AS user_id",
            "timestamp_ntz'2024-01-15' AS event_time",
            "'a' AS category_code",
        )
        reach.add(users_df, f"from-{start_id}")
    counts = [row.user_count for row in reach.estimates().collect()]
    assert counts == pytest.approx([300_000] * 3, rel=0.03)
    assert len(reach.sketches.read().first().users) < 17_000


def test_price_quantiles_are_within_rank_error_bound(spark, folder):
    prices_by_category = dict(
        connect_duckdb(folder).sql(with_shared_views(SORTED_PRICES_SQL)).fetchall()
    )
    estimates = approx_price_quantiles(spark, folder).collect()
    assert len(estimates) == 6 * len(prices_by_category)
    for category, percentile, count, price in estimates:
        prices = prices_by_category[category]
        rank = count * percentile / 100
        tolerance = count / 1000 + 1
        assert count == len(prices) and price in prices
        assert (
            bisect_left(prices, price) + 1 - tolerance
            <= rank
            <= bisect_right(prices, price) + tolerance
        )
