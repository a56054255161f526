"""Models are evaluated on held-out events, which must not leak into training."""

import math
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from shoptrail.datasets.extract import before_day
from shoptrail.dates import TRAINING_CUTOFF
from shoptrail.definitions import with_shared_views
from shoptrail.models import queries
from shoptrail.models.anomalies import score_sessions
from shoptrail.models.carts import predict_cart_purchases
from shoptrail.models.categories import impute_categories
from shoptrail.models.churn import predict_churn
from shoptrail.models.embeddings import DIMENSIONS, embed_products
from shoptrail.models.forecast import forecast_revenue
from shoptrail.models.recommendations import (
    CATEGORY_AFFINITY_WEIGHT,
    AFFINITY_SMOOTHING,
)
from shoptrail.models.segments import MEASURES, segment_users
from shoptrail.session import override_settings
from shoptrail.sources.parquet import read_history
from tests.support import (
    force_large_data_paths,
    assert_rows,
    at,
    data_dir,
    connect_duckdb,
    event,
    events,
    assert_shuffle_bytes_below,
)

KNOWN_CATEGORIES_SQL = """
SELECT product_id, first(main_category ORDER BY n DESC, main_category) FILTER (n > 0)
FROM (
    SELECT product_id, main_category, count(category_code) AS n FROM {events}
    WHERE product_id IS NOT NULL GROUP BY ALL
) GROUP BY ALL
"""
USER_INTERACTIONS_SQL = """
SELECT user_id, list(DISTINCT product_id) FROM history
WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND event_day {} DATE '2024-01-01' GROUP BY ALL
"""


@pytest.fixture
def sample():
    return data_dir("sf0.01")


def ask(folder, sql):
    return connect_duckdb(folder).sql(with_shared_views(sql)).fetchall()


def compute_roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / negatives
    )


def collect_probabilities(df, *key_cols):
    return {
        tuple(row[name] for name in key_cols): row.probability for row in df.collect()
    }


def test_every_cart_after_cutoff_is_scored(spark, folder):
    scored_df = queries.cart_purchase_model(spark, folder)
    expected_sql = """
        SELECT user_id, user_session, product_id,
               min(event_time) FILTER (event_type = 'cart') AS carted_at,
               max(event_time) FILTER (event_type = 'purchase') >= carted_at IS true
        FROM session_events WHERE product_id IS NOT NULL
        GROUP BY 1, 2, 3 HAVING carted_at >= DATE '2024-01-01'
    """
    assert_rows(
        scored_df.where("probability BETWEEN 0 AND 1").drop("probability"),
        ask(folder, expected_sql),
    )


def test_cart_model_predicts_purchases_without_label_leakage(spark, sample, tmp_path):
    history_df = read_history(spark, sample)
    key_cols = ("user_id", "user_session", "product_id")
    scored_df = predict_cart_purchases(
        history_df, TRAINING_CUTOFF, str(tmp_path / "model")
    )
    predictions = scored_df.toPandas()
    assert compute_roc_auc(predictions.purchased, predictions.probability) >= 0.6
    assert abs(predictions.probability.mean() - predictions.purchased.mean()) <= 0.1

    masked_df = history_df.where(
        before_day(TRAINING_CUTOFF) | (F.col("event_type") == "cart")
    )
    rescored_df = predict_cart_purchases(
        masked_df, TRAINING_CUTOFF, str(tmp_path / "blind")
    )
    assert collect_probabilities(rescored_df, *key_cols) == pytest.approx(
        collect_probabilities(scored_df, *key_cols)
    )


def test_every_recently_active_user_is_scored(spark, folder):
    scored_df = queries.churn_model(spark, folder)
    expected_sql = """
        SELECT user_id,
               count(DISTINCT event_day)
                   FILTER (event_day BETWEEN '2023-12-04' AND '2023-12-31') AS n,
               count(*) FILTER (event_day BETWEEN '2024-01-01' AND '2024-01-14') = 0
        FROM history WHERE user_id IS NOT NULL GROUP BY ALL HAVING n > 0
    """
    assert_rows(
        scored_df.where("probability BETWEEN 0 AND 1").drop("probability"),
        ask(folder, expected_sql),
    )


def test_churn_model_predicts_churn_without_label_leakage(spark, sample, tmp_path):
    history_df = read_history(spark, sample)
    scored_df = predict_churn(history_df, TRAINING_CUTOFF, str(tmp_path / "model"))
    predictions = scored_df.toPandas()
    assert compute_roc_auc(predictions.churned, predictions.probability) >= 0.65

    masked_df = history_df.where(before_day(TRAINING_CUTOFF))
    rescored_df = predict_churn(masked_df, TRAINING_CUTOFF, str(tmp_path / "blind"))
    assert collect_probabilities(rescored_df, "user_id") == pytest.approx(
        collect_probabilities(scored_df, "user_id")
    )


def test_recommendations_match_brute_force_scoring_of_unseen_products(spark, folder):
    seen_by_user = dict(ask(folder, USER_INTERACTIONS_SQL.format("<")))
    training_events_sql = """(
        FROM wide_rows
        WHERE origin = 'history' AND user_id IS NOT NULL AND event_day < DATE '2024-01-01'
    )"""
    category_by_product = dict(
        ask(folder, KNOWN_CATEGORIES_SQL.format(events=training_events_sql))
    )
    popularity = Counter(
        product for products in seen_by_user.values() for product in products
    )
    category_counts = Counter(
        category_by_product[product] for product in popularity.elements()
    )
    total = popularity.total()
    actual_scores = defaultdict(list)
    for row in sorted(queries.product_recommendations(spark, folder).collect()):
        assert row.product_id not in seen_by_user[row.user_id]
        assert row.position == len(actual_scores[row.user_id]) + 1
        actual_scores[row.user_id].append(row.score)

    for user, products in seen_by_user.items():
        user_category_counts = Counter(
            category_by_product[product] for product in products
        )
        affinity = {
            category: (user_category_counts[category] * total / n + AFFINITY_SMOOTHING)
            / (len(products) + AFFINITY_SMOOTHING)
            for category, n in category_counts.items()
        }
        expected_scores = [
            popularity[product]
            / total
            * (
                1
                - CATEGORY_AFFINITY_WEIGHT
                + CATEGORY_AFFINITY_WEIGHT * affinity[category_by_product[product]]
            )
            for product in popularity.keys() - set(products)
        ]
        assert actual_scores[user] == pytest.approx(
            sorted(expected_scores, reverse=True)[:10]
        )


def test_recommendations_outperform_popularity_baseline(spark):
    folder = data_dir("sf0.1")
    train, holdout = (
        dict(ask(folder, USER_INTERACTIONS_SQL.format(operator)))
        for operator in ("<", ">=")
    )
    popularity = Counter(product for products in train.values() for product in products)
    ranked_products = sorted(
        popularity, key=lambda product: (-popularity[product], product)
    )
    baseline_hits = 0
    for user in train.keys() & holdout.keys():
        seen = set(train[user])
        unseen = [
            product
            for product in ranked_products[: len(seen) + 10]
            if product not in seen
        ]
        baseline_hits += len(set(unseen[:10]) & set(holdout[user]))
    recommendations = queries.product_recommendations(spark, folder).collect()
    assert (
        sum(row.product_id in holdout.get(row.user_id, ()) for row in recommendations)
        > baseline_hits
    )


def test_six_segments_explain_most_of_the_variance(spark, sample):
    users = queries.user_segments(spark, sample).toPandas()
    features = np.log1p(users[list(MEASURES)])
    squared_residuals = (
        features - features.groupby(users.segment).transform("mean")
    ) ** 2
    assert sorted(users.segment.unique()) == list(range(6))
    assert (
        squared_residuals.sum().sum()
        <= ((features - features.mean()) ** 2).sum().sum() / 4
    )


@pytest.mark.parametrize("different", [3, 7])
def test_no_segment_is_empty_when_most_users_are_identical(spark, tmp_path, different):
    rows = [
        event(user_id=user, product_id=n)
        for user in range(different)
        for n in range(user + 1)
    ]
    rows += [event(user_id=100 + user) for user in range(500)] + [
        event(user_id=None),
        event(None),
    ]
    users = segment_users(events(spark, *rows), str(tmp_path)).collect()
    assert len(users) == different + 500
    assert {row.segment for row in users} == set(range(min(different, 6)))
    assert len({(row.views, row.segment) for row in users}) == different
    assert spark.read.parquet(str(tmp_path)).count() == min(different, 6)


def test_imputation_assigns_a_known_category_to_every_product(spark, folder):
    products = queries.category_imputation(spark, folder).collect()
    known_categories = ask(folder, KNOWN_CATEGORIES_SQL.format(events="history"))
    assert_rows([row[:2] for row in products], known_categories)
    assert {row.predicted_category for row in products} <= {
        name for _, name in known_categories
    } - {None}


def test_imputation_is_accurate_on_labeled_products(spark, sample):
    labeled = queries.category_imputation(spark, sample).toPandas().dropna()
    assert (labeled.known_category == labeled.predicted_category).mean() >= 0.8


def test_imputation_ignores_the_products_own_category(spark):
    null_features = {"user_id": None, "brand": None, "price": None}
    events_df = events(
        spark,
        event(product_id=1, category_code="garden"),
        event(product_id=2, category_code="office"),
        event(product_id=3, category_code="garden", **null_features),
        event(product_id=4, category_code="office", **null_features),
    )
    predicted_df = impute_categories(events_df).select(
        "product_id", "predicted_category"
    )
    assert_rows(
        predicted_df, [(1, "office"), (2, "garden"), (3, "office"), (4, "garden")]
    )


def test_forecast_outperforms_seasonal_naive_baseline(spark, sample):
    revenue_sql = (
        "SELECT (main_category, event_day), sum(price) FROM history_sales GROUP BY ALL"
    )
    revenue = defaultdict(float, ask(sample, revenue_sql))
    forecast_error = naive_error = 0
    for category, day, actual, forecast in queries.revenue_forecast(
        spark, sample
    ).collect():
        assert (
            actual == pytest.approx(revenue[category, day]) and 0 <= forecast < math.inf
        )
        baseline_day = TRAINING_CUTOFF + timedelta(days=day.weekday() - 7)
        forecast_error += abs(actual - forecast)
        naive_error += abs(actual - revenue[category, baseline_day])
    assert 0 < forecast_error < naive_error


def test_forecast_captures_weekly_seasonality_and_ignores_price_outliers(spark):
    days = [at("2023-12-04") + timedelta(days=n) for n in range(28)]
    sales = [(day, 1, 10.0) for day in days] + [
        (day, 2, 10.0) for day in days if day.weekday() > 4
    ]
    sales += [(days[-1], 3, 1e6), (days[-1], 4, math.nan), (at("2024-01-02"), 1, 500.0)]
    rows = [
        event(day, event_type="purchase", user_id=user, price=p)
        for day, user, p in sales
    ]
    forecast = sorted(forecast_revenue(events(spark, *rows), TRAINING_CUTOFF).collect())
    assert [row.forecast_revenue for row in forecast] == ([10.0] * 5 + [20.0] * 2) * 2


def test_forecast_trains_on_days_long_before_cutoff(spark):
    days = [at("2023-12-31") - timedelta(days=days_ago) for days_ago in range(400)]
    prices = [5.0] * 60 + [10.0] * 340
    rows = [
        event(day, event_type="purchase", price=price)
        for day, price in zip(days, prices)
    ]
    forecast = forecast_revenue(events(spark, *rows), TRAINING_CUTOFF).collect()
    assert {row.forecast_revenue for row in forecast} == {10.0}


def test_churn_model_trains_on_full_history_by_default(spark, tmp_path):
    churned_events = [event("2023-03-06", user_id=user) for user in range(100, 200)]
    active_days = [
        at("2023-12-25") - timedelta(weeks=weeks_ago) for weeks_ago in range(0, 8, 2)
    ]
    retained_events = [
        event(day, user_id=user) for day in active_days for user in (1, 2)
    ]
    history_df = events(
        spark, *churned_events, *retained_events, event("2023-12-18", user_id=3)
    )

    def score_new_user(**options):
        scored_df = predict_churn(
            history_df, TRAINING_CUTOFF, str(tmp_path / "model"), **options
        )
        return scored_df.where("user_id = 3").first().probability

    assert score_new_user(training_snapshots=2) < 0.5 < score_new_user()


def test_frequent_products_get_unit_vectors(spark, folder):
    products = queries.product_embeddings(spark, folder).collect()
    expected_sql = """
        SELECT product_id, count(DISTINCT (user_id, user_session)) AS n FROM session_events
        WHERE product_id IS NOT NULL GROUP BY ALL HAVING n >= 20
    """
    assert_rows([row[:2] for row in products], ask(folder, expected_sql))
    vectors = np.array([row.embedding for row in products])
    assert vectors.shape[1] == 32 and np.allclose(np.linalg.norm(vectors, axis=1), 1)


def test_nearest_neighbors_mostly_share_a_category(spark, sample):
    products = queries.product_embeddings(spark, sample).toPandas().dropna()
    vectors = np.stack(products.embedding)
    categories = products.known_category.to_numpy()
    nearest = (vectors @ vectors.T - 2 * np.eye(len(vectors))).argmax(axis=1)
    assert (categories[nearest] == categories).mean() >= 0.7


def make_browsing_events(users, products):
    rng = np.random.default_rng(0)
    sessions = [
        (user, rng.choice(products, 3, replace=False).tolist()) for user in range(users)
    ]
    return [
        event(user_id=user, product_id=product)
        for user, viewed in sessions
        for product in viewed
    ]


def test_embedding_does_not_shuffle_a_vector_per_session(spark):
    events_df = events(spark, *make_browsing_events(users=10_000, products=50))
    with (
        override_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}),
        assert_shuffle_bytes_below(spark, 2 * 10_000 * DIMENSIONS * 8),
    ):
        assert embed_products(events_df).count() == 50


def test_session_skew_handling_does_not_change_embeddings(spark):
    crawler_events = [event(user_id=-1, product_id=product) for product in range(12)]
    events_df = events(
        spark, *make_browsing_events(users=40, products=12), *crawler_events
    )
    expected = sorted(embed_products(events_df, min_sessions=2).collect())
    with force_large_data_paths(spark):
        actual = sorted(embed_products(events_df, min_sessions=2).collect())
    assert len(expected) == 12 and [row[:3] for row in actual] == [
        row[:3] for row in expected
    ]
    vectors = [np.array([row.embedding for row in rows]) for rows in (actual, expected)]
    assert vectors[0] == pytest.approx(vectors[1], abs=1e-12)


def test_scraping_and_zero_price_purchases_get_highest_anomaly_scores(spark):
    start = at("2024-01-15 12:00")
    normal_events = [
        event(start + timedelta(minutes=n), user_id=user)
        for user in range(100)
        for n in range(1 + user % 3)
    ]
    scraper_events = [
        event(start + timedelta(seconds=n), user_id=-1, product_id=n)
        for n in range(200)
    ]
    zero_price_events = [
        event(event_type="purchase", user_id=-2, product_id=n, price=0.0)
        for n in range(9)
    ]
    incomplete_events = [
        event(user_id=-3, price=math.nan),
        event(user_id=None),
        event(None, user_id=-4),
    ]
    scored = score_sessions(
        events(
            spark,
            *normal_events,
            *scraper_events,
            *zero_price_events,
            *incomplete_events,
        )
    ).collect()
    assert len(scored) == 103 and all(0 <= row.score < math.inf for row in scored)
    assert {row.user_id for row in sorted(scored, key=lambda row: -row.score)[:2]} == {
        -1,
        -2,
    }
