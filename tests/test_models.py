"""Tests that evaluate the models against simple baselines on a time-based holdout set."""

import random
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from assayline.models.crawlers import score_crawling
from assayline.models.forecast import forecast_orders
from assayline.models.holdout import holdout_start
from assayline.models.propensity import score_sessions
from assayline.models.recommendations import recommend_products
from assayline.models.segments import ACTIVITY_COLUMNS, segment_users
from assayline.plans import models
from assayline.schemas import CATALOG_SCHEMA
from assayline.sources.snapshot import Snapshot
from tests.compare import connect_duckdb
from tests.rows import DAY_ONE, START, event, make_dataframe, values


@pytest.fixture(scope="module")
def folder(data_dir) -> str:
    return f"{data_dir}/sf0.1"


@pytest.fixture(scope="module")
def events(folder) -> pd.DataFrame:
    """Return silver events in arrival order, with ``is_test`` marking the last 7 ingest days."""
    query = """SELECT * EXCLUDE (event_raw), ingest_date > max(ingest_date) OVER () - 7 AS is_test,
                      coalesce(event_type = 'purchase', false) AS bought
               FROM silver_history ORDER BY ingest_date, kafka_ingest_ts, event_id"""
    return connect_duckdb(folder).sql(query).df()


def area_under_roc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    rank_sum = scores.rank()[labels].sum() - positives * (positives + 1) / 2
    return rank_sum / (positives * (~labels).sum())


def test_propensity_auc_exceeds_device_baseline(spark, folder, events):
    events = events[events.session_id.fillna("") != ""].fillna({"device": "none"})
    first_events = events.drop_duplicates("session_id").set_index("session_id")
    train_labels = events[~events.is_test].groupby("session_id").bought.any()
    device_rates = train_labels.groupby(first_events.device).mean()

    predictions = (
        models.purchase_propensity(spark, folder).toPandas().set_index("session_id")
    )
    assert sorted(predictions.index) == sorted(first_events.index[first_events.is_test])
    assert predictions.purchased.equals(
        events.groupby("session_id").bought.any()[predictions.index]
    )
    assert predictions.probability.between(0, 1).all()
    baseline = (
        first_events.device[predictions.index]
        .map(device_rates)
        .fillna(train_labels.mean())
    )
    assert area_under_roc(
        predictions.purchased, predictions.probability
    ) > 0.02 + area_under_roc(predictions.purchased, baseline)


def test_session_is_scored_when_training_features_are_constant(spark):
    holdout_date = DAY_ONE + timedelta(days=1)
    null_fields = {"event_type": None, "device": None, "price": None}
    rows = [event("a", session_id=name, user_id=name, **null_fields) for name in "wxyz"]
    rows += [
        event("b", session_id="w"),
        event("c", session_id="new", ingest_date=holdout_date, **null_fields),
    ]
    (prediction,) = score_sessions(make_dataframe(spark, rows), holdout_date).collect()
    assert (prediction.session_id, prediction.purchased) == ("new", False)
    assert 0 < prediction.probability < 0.5


def test_recommendations_outperform_popularity_baseline(spark, folder, events):
    interactions = events.dropna(subset="product_id")[
        ["user_id", "product_id", "is_test"]
    ]
    training = interactions[~interactions.is_test].drop_duplicates()
    holdout_pairs = set(
        zip(
            interactions[interactions.is_test].user_id,
            interactions[interactions.is_test].product_id,
        )
    )
    seen_by_user = training.groupby("user_id").product_id.agg(set)
    popularity = training.product_id.value_counts()
    ranked_products = sorted(
        popularity.index, key=lambda product: (-popularity[product], product)
    )
    baseline_pairs = {
        (user, product)
        for user, seen in seen_by_user.items()
        for product in [
            candidate
            for candidate in ranked_products[: len(seen) + 10]
            if candidate not in seen
        ][:10]
    }

    recommendations = (
        models.product_recommendations(spark, folder).toPandas().sort_values("place")
    )
    recommended_pairs = set(zip(recommendations.user_id, recommendations.product_id))
    assert len(recommended_pairs) == len(recommendations) == 10 * len(seen_by_user)
    assert not any(product in seen_by_user[user] for user, product in recommended_pairs)
    assert recommendations.groupby("user_id").score.is_monotonic_decreasing.all()
    assert len(recommended_pairs & holdout_pairs) > 1.2 * len(
        baseline_pairs & holdout_pairs
    )


def test_recommendations_match_brute_force_scoring(spark, at_any_size):
    rng = random.Random(2)
    categories = {f"p{n}": [None, "", "all", "toys"][n % 4] for n in range(24)}
    seen_by_user = {
        f"u{n}": rng.sample(list(categories), rng.randint(1, 6)) for n in range(25)
    }
    seen_by_user |= {"saw most": list(categories)[2:], "saw all": list(categories)}
    rows = [
        event(
            event_type="page_view",
            user_id=user,
            product_id=product,
            category=categories[product],
        )
        for user, seen in seen_by_user.items()
        for product in seen
    ]

    def score_product(user: str, product: str) -> float:
        category_rows = [row for row in rows if row["category"] == categories[product]]
        popularity = sum(row["product_id"] == product for row in rows)
        category_affinity = sum(row["user_id"] == user for row in category_rows)
        return category_affinity * popularity / len(
            category_rows
        ) + 4 * popularity / len(rows)

    recommendations = (
        recommend_products(make_dataframe(spark, rows * 2), limit=3)
        .sort("place")
        .collect()
    )
    for user, seen in seen_by_user.items():
        expected = sorted(
            (score_product(user, product) for product in categories.keys() - seen),
            reverse=True,
        )
        assert [
            row.score for row in recommendations if row.user_id == user
        ] == pytest.approx(expected[:3])


def test_segments_have_lower_inertia_than_activity_quintiles(spark, folder, events):
    users = (
        models.shopper_segments(spark, folder)
        .toPandas()
        .set_index("user_id")
        .sort_index()
    )
    features = np.log1p(users[list(ACTIVITY_COLUMNS)])

    def compute_inertia(labels: pd.Series) -> float:
        return (
            ((features - features.groupby(labels).transform("mean")) ** 2)
            .to_numpy()
            .sum()
        )

    assert users.session_count.equals(events.groupby("user_id").session_id.nunique())
    assert set(users.segment) == set(range(5))
    centroids = features.groupby(users.segment).mean().to_numpy()
    nearest_centroid = (
        ((features.to_numpy()[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    )
    assert (nearest_centroid == users.segment).mean() >= 0.99
    quintiles = pd.qcut(
        events.groupby("user_id").size().rank(method="first"), 5, labels=False
    )
    assert compute_inertia(users.segment) < compute_inertia(quintiles)


def test_users_with_equal_activity_share_a_segment(spark):
    rows = [
        event(user_id=user, event_type=None, session_id=None) for user in ("a", "b", "")
    ]
    assert values(segment_users(make_dataframe(spark, rows)), "segment") == [0, 0, 0]


def test_forecast_outperforms_daily_average_baseline(spark, folder, events):
    forecast = models.orders_forecast(spark, folder).toPandas()
    training = events[~events.is_test]
    holdout = events[events.is_test]
    daily_average = (
        training.groupby("category").bought.sum() / training.ingest_date.nunique()
    )
    assert len(forecast) == 7 * forecast.category.nunique()
    catalog_events = holdout[holdout.category.isin(forecast.category)]
    assert forecast.actual_orders.sum() == catalog_events.bought.sum()
    abs_error = (forecast.forecast_orders - forecast.actual_orders).abs().sum()
    assert (
        abs_error
        < 0.9
        * (forecast.category.map(daily_average) - forecast.actual_orders).abs().sum()
    )


def test_forecast_learns_weekly_seasonality_and_covers_unsold_categories(spark):
    days = [DAY_ONE + timedelta(days=n) for n in range(28)]
    orders_by_day = {day: 300 if day.weekday() > 4 else 100 for day in days}
    rows = [event(ingest_date=day) for day in days for _ in range(orders_by_day[day])]
    catalog_df = make_dataframe(
        spark, [{"category": name} for name in ("garden", "toys", None)], CATALOG_SCHEMA
    )
    forecast_df = forecast_orders(
        make_dataframe(spark, rows), catalog_df, days[-1] + timedelta(days=1)
    )
    predictions = [
        row.forecast_orders
        for row in forecast_df.sort("category", "ingest_date").collect()
    ]
    assert predictions == pytest.approx([100] * 5 + [300] * 2 + [0] * 7, rel=0.05)


def test_holdout_labels_do_not_leak_into_predictions(spark, awkward_dir):
    snapshot = Snapshot(spark, awkward_dir)
    silver_df = snapshot.silver.read()
    catalog_df = snapshot.catalog.read()
    holdout_date = holdout_start(silver_df)
    holdout_purchases_df = silver_df.withColumns(
        {
            "event_type": F.lit("purchase"),
            "ingest_date": F.lit(holdout_date + timedelta(days=6)),
            "kafka_ingest_ts": F.lit(START + timedelta(days=999)),
        }
    )

    def predict(events_df) -> list[float]:
        sessions = score_sessions(events_df, holdout_date).sort("session_id").collect()
        forecast_df = forecast_orders(events_df, catalog_df, holdout_date)
        orders = forecast_df.sort("category", "ingest_date").collect()
        return [row[-1] for row in sessions + orders]

    assert predict(silver_df.union(holdout_purchases_df)) == pytest.approx(
        predict(silver_df)
    )


def test_crawler_is_flagged_but_busy_shared_session_is_not(spark):
    rng = random.Random(4)

    def make_session_events(
        session_id: str,
        event_count: int,
        interval_seconds: int,
        cart_probability: float,
    ) -> list[dict]:
        return [
            event(
                session_id=session_id,
                event_type=(
                    "add_to_cart" if rng.random() < cart_probability else "page_view"
                ),
                kafka_ingest_ts=START + timedelta(seconds=n * interval_seconds),
                event_ts=None,
            )
            for n in range(event_count)
        ]

    shopper_rows = [
        row
        for n in range(200)
        for row in make_session_events(f"s{n}", rng.randint(1, 14), 35, 0.25)
    ]
    high_volume_rows = make_session_events("crawler", 200, 2, 0) + make_session_events(
        "kiosk", 400, 900, 0.25
    )
    missing_session_rows = make_session_events("", 300, 1, 0) + make_session_events(
        None, 300, 1, 0
    )
    scores_df = score_crawling(
        make_dataframe(spark, shopper_rows + high_volume_rows + missing_session_rows)
    )
    assert scores_df.count() == 202
    assert values(scores_df.where("is_unusual"), "session_id") == ["crawler"]
