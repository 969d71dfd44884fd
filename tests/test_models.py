"""Evaluate the models on held-out views against naive baselines."""

from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from footfall.functions.times import time_literal
from footfall.operators.views import split_at
from footfall.plans.models.audit import audit_accounts
from footfall.plans.models.durations import predict_durations, predict_view_durations
from footfall.plans.models.forecast import forecast_hourly_views, forecast_views
from footfall.plans.models.recommendations import recommend_items, recommend_pages
from footfall.plans.models.returning import predict_returning_users, predict_returns
from footfall.plans.models.robots import (
    detect_robot_users,
    summarize_robot_traffic,
    flag_robot_views,
    score_accounts,
)
from footfall.plans.models.segments import assign_segments, segment_users
from footfall.schemas import EVENTS, PAGES
from footfall.site import MODEL_CUTOFF
from footfall.sources.tables import read_table
from tests.support import assert_same_rows, make_df, page, collect_sorted, view

CUTOFF = datetime.fromisoformat(MODEL_CUTOFF)


@pytest.fixture(scope="module")
def data_dir(data_root):
    return f"{data_root}/sf0.1"


@pytest.fixture(scope="module")
def views(data_dir):
    return pd.read_parquet(f"{data_dir}/pv_events.parquet")


def test_recommendations_exclude_seen_items_and_beat_popularity_baseline(
    spark, data_dir, views
):
    pages = pd.read_parquet(f"{data_dir}/site_pages.parquet")
    items = views[
        views.page_id.isin(pages.id[pages.url_text.str.startswith("/item/")])
    ].dropna(subset="user_id")
    train = items[items.created_at < CUTOFF]
    test = items[items.created_at >= CUTOFF]
    seen, held_out = (
        split.groupby("user_id").page_id.agg(set) for split in (train, test)
    )
    popular = (
        train.groupby("page_id")
        .user_id.nunique()
        .sort_values(ascending=False, kind="stable")
        .index
    )

    result = recommend_pages(spark, data_dir).toPandas()
    result = result.sort_values(
        ["user_id", "score", "page_id"], ascending=[True, False, True]
    )
    assert result.place.tolist() == list(range(1, 11)) * len(seen)
    assert set(result.page_id) <= set(popular)
    hits = baseline_hits = 0
    for user, recommended in result.groupby("user_id").page_id.agg(set).items():
        assert len(recommended - seen[user]) == 10
        baseline_items = [
            item for item in popular[: len(seen[user]) + 10] if item not in seen[user]
        ][:10]
        hits += not recommended.isdisjoint(held_out.get(user, ()))
        baseline_hits += not set(baseline_items).isdisjoint(held_out.get(user, ()))
    assert hits > 1.4 * baseline_hits


def test_top_k_recommendations_are_prefix_of_full_ranking(spark):
    rng = np.random.default_rng(1)
    histories = {
        user: 4 * rng.integers(6) + rng.integers(8, size=rng.integers(1, 9))
        for user in range(30)
    }
    histories[30] = np.arange(27)
    rows = [
        view(100 * user + n, user, int(item), n)
        for user, items in histories.items()
        for n, item in enumerate(items)
    ]
    views = make_df(spark, EVENTS, rows)
    pages = make_df(spark, PAGES, [page(n, f"/item/{n}") for n in range(40)])

    full_ranking = recommend_items(views, pages, k=100).collect()
    viewed = {row[2] for row in rows}
    assert {(row.user_id, row.page_id) for row in full_ranking} == {
        (user, item)
        for user, items in histories.items()
        for item in viewed - set(items)
    }
    assert_same_rows(
        recommend_items(views, pages, k=3).collect(),
        [row for row in full_ranking if row.place <= 3],
    )


def test_segments_have_low_within_cluster_variance(spark, data_dir, views):
    users = segment_users(spark, data_dir).toPandas().set_index("user_id").sort_index()
    expected = views.assign(day=views.created_at.dt.date).groupby("user_id")
    assert users.views.tolist() == expected.size().tolist()
    assert users.active_days.tolist() == expected.day.nunique().tolist()
    assert users.pages.tolist() == expected.page_id.nunique().tolist()
    assert np.allclose(users.avg_ms, expected.duration_ms.mean().fillna(0))

    features = np.c_[
        np.log(users.views),
        np.log(users.active_days),
        users.pages / users.views,
        np.log1p(users.avg_ms),
    ]
    features = (features - features.mean(0)) / features.std(0)
    assert set(users.segment) == set(range(5))
    centroids = np.array(
        [features[users.segment == segment].mean(0) for segment in range(5)]
    )
    assert (
        ((features[:, None] - centroids) ** 2).sum(2).argmin(1) == users.segment
    ).mean() >= 0.98
    assert ((features - centroids[users.segment]) ** 2).sum() <= 0.45 * (
        features**2
    ).sum()


def test_users_with_identical_features_share_a_segment(spark):
    views = make_df(
        spark, EVENTS, [view(user, user, 1, duration_ms=None) for user in range(4)]
    )
    assert collect_sorted(assign_segments(views, 5)) == [
        (user, 1, 1, 1, 0.0, 0) for user in range(4)
    ]


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_return_probabilities_beat_base_rate(spark, data_root, size):
    views = pd.read_parquet(f"{data_root}/{size}/pv_events.parquet").dropna(
        subset="user_id"
    )
    users = predict_returning_users(spark, f"{data_root}/{size}").toPandas()
    assert sorted(users.user_id) == sorted(
        set(views.user_id[views.created_at < CUTOFF])
    )
    in_label_window = views.created_at.between(
        CUTOFF, CUTOFF + timedelta(days=7), inclusive="left"
    )
    assert users.returned.equals(users.user_id.isin(views.user_id[in_label_window]))
    assert users.probability.between(0, 1).all()
    assert (
        (users.probability - users.returned) ** 2
    ).mean() <= 0.85 * users.returned.var(ddof=0)


def test_duration_predictions_beat_median_baseline(spark, data_dir, views):
    result = predict_view_durations(spark, data_dir).toPandas()
    assert sorted(result.id) == sorted(views.id[views.created_at >= CUTOFF])
    assert (np.isfinite(result.predicted_ms) & (result.predicted_ms >= 0)).all()
    actual = np.log1p(result.duration_ms)
    median = views.duration_ms[views.created_at < CUTOFF].median()
    assert (np.log1p(result.predicted_ms) - actual).abs().mean() <= 0.55 * (
        np.log1p(median) - actual
    ).abs().mean()


def test_unseen_page_falls_back_to_section_duration(spark):
    pages = make_df(
        spark,
        PAGES,
        [
            page(1, "/guide/a"),
            page(2, "/help/a"),
            page(3, "/guide/b"),
            page(4, "/help/b"),
        ],
    )
    train = make_df(
        spark,
        EVENTS,
        [view(n, None, 1 + n % 2, duration_ms=(9000, 300)[n % 2]) for n in range(40)],
    )
    test = make_df(
        spark,
        EVENTS,
        [
            view(1, 7, 3, device_id=None),
            view(2, None, 4, device_id=99),
            view(3, 7, 999),
        ],
    )
    guide_ms, help_ms, unknown_ms = (
        row.predicted_ms
        for row in sorted(predict_durations(train, test, pages).collect())
    )
    assert (guide_ms, help_ms) == pytest.approx((9000, 300))
    assert help_ms < unknown_ms < guide_ms


def test_forecast_beats_seasonal_naive_baseline(spark, data_dir, views):
    counts = views.groupby(
        [views.country.str.upper(), views.created_at.dt.floor("h")]
    ).size()
    result = forecast_hourly_views(spark, data_dir).toPandas()
    countries = views.country[views.created_at < CUTOFF].str.upper().unique()
    keys = list(zip(result.country, result.hour_start))
    assert sorted(keys) == sorted(
        (country, CUTOFF + timedelta(hours=n))
        for country in countries
        for n in range(168)
    )
    assert result.actual_views.tolist() == [counts.get(key, 0) for key in keys]
    assert (result.forecast_views >= 0).all()
    last_week = [
        counts.get((country, start - timedelta(days=7)), 0) for country, start in keys
    ]
    error, naive_error = (
        ((pred - result.actual_views) ** 2).sum()
        for pred in (result.forecast_views, last_week)
    )
    assert error < 0.6 * naive_error


def test_forecast_is_robust_to_spikes_and_outages(spark):
    views_at_noon = {day: 10 for day in range(-14, 14)} | {-3: 500, 5: 1}
    rows = [
        view(1000 * day + n, 1, 1, day * 86_400)
        for day, count in views_at_noon.items()
        for n in range(count)
    ]
    forecast = forecast_views(make_df(spark, EVENTS, rows), MODEL_CUTOFF, 168).collect()
    assert {(row.hour_start.hour == 12, row.forecast_views) for row in forecast} == {
        (True, 10),
        (False, 0),
    }


def test_views_after_cutoff_do_not_leak_into_predictions(spark, data_root):
    views = read_table(spark, f"{data_root}/sf0.01", EVENTS)
    train, test = split_at(views, MODEL_CUTOFF)
    perturbed = train.union(
        test.limit(50).withColumn("created_at", time_literal(MODEL_CUTOFF))
    )
    for predict in (
        lambda df: predict_returns(df, MODEL_CUTOFF).drop("returned"),
        lambda df: forecast_views(df, MODEL_CUTOFF, 48).drop("actual_views"),
    ):
        assert_same_rows(
            predict(perturbed).collect(), predict(views).collect(), tolerance=1e-6
        )


def test_high_volume_short_duration_accounts_are_flagged_as_robots(
    spark, data_dir, views
):
    accounts = views.groupby("user_id").duration_ms.agg(["median", "size"])
    result = detect_robot_users(spark, data_dir).toPandas()
    assert len(result) == len(accounts)
    expected_robots = set(
        accounts.index[(accounts["median"] < 100) & (accounts["size"] > 100)]
    )
    assert expected_robots and set(result.user_id[result.is_robot]) == expected_robots


def test_robot_flag_requires_two_anomalous_features(spark):
    normal = [
        view(100 * user + n, user, n, n * (40 + user), duration_ms=2000)
        for user in range(20)
        for n in range(12)
    ]
    zero_duration = [view(5000 + n, 50, n, n * 50, duration_ms=0) for n in range(12)]
    crawler = [view(6000 + n, 60, n, n, duration_ms=None) for n in range(400)]
    views = make_df(
        spark, EVENTS, [*normal, *zero_duration, *crawler, view(7000, None, 1)]
    )

    accounts = score_accounts(views)
    human_views = (
        flag_robot_views(views, accounts).where("NOT is_robot").select(*views.columns)
    )
    assert collect_sorted(human_views) == collect_sorted(
        views.where(~col("user_id").eqNullSafe(60))
    )
    assert score_accounts(human_views).where("is_robot").isEmpty()
    by_page = collect_sorted(summarize_robot_traffic(views, accounts))
    assert (by_page[0], by_page[-1]) == (
        (0, 22, 1, 1 / 22, 40000 / 21),
        (399, 1, 1, 1.0, None),
    )


def test_robot_score_is_discounted_for_accounts_with_few_views(spark):
    normal = [
        view(100 * user + n, user, n, n * (40 + user), duration_ms=2000)
        for user in range(20)
        for n in range(12)
    ]
    suspicious = [
        view(100 * user + n, user, n, n, duration_ms=20)
        for user in (32, 34, 38)
        for n in range(user - 30)
    ]
    scores = (
        score_accounts(make_df(spark, EVENTS, normal + suspicious))
        .where("user_id > 30")
        .orderBy("views")
    )
    two_view_score, four_view_score, eight_view_score = (
        row.robot_score for row in scores.collect()
    )
    assert 0 < two_view_score < four_view_score < eight_view_score


def test_audit_beats_all_human_baseline_on_held_out_labels(spark, data_dir):
    accounts = audit_accounts(spark, data_dir).toPandas()
    assert (
        len(accounts)
        == pd.read_parquet(f"{data_dir}/audit_views.parquet").user_id.nunique()
    )
    labeled = accounts[accounts.held_out & accounts.verdict.isin(["person", "crawler"])]
    assert (
        (labeled.is_robot == (labeled.verdict == "crawler")).mean()
        > 0.8
        > (labeled.verdict == "person").mean()
    )
