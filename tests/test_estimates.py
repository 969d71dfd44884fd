"""Compare estimates with exact results, using enough distinct users to put the sketches in estimation mode."""

from datetime import date

import numpy as np
import pandas as pd
import pytest

from footfall.plans.traffic.estimates import (
    DAILY_USERS,
    SKETCH_LG_NOM_ENTRIES,
    approx_duration_percentiles,
    approx_frequent_urls,
    approx_range_unique_users,
    approx_top_pages,
    estimate_top_pages,
    estimate_users_between,
    estimate_users_in_all_ranges,
    find_frequent_urls,
    sketch_daily_users,
)
from footfall.schemas import EVENTS
from footfall.sources.tables import read_table
from tests.support import (
    columns,
    make_df,
    get_executed_plan,
    collect_sorted,
    save,
    view,
)


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    rng, num_rows = np.random.default_rng(2), 120_000
    users = rng.integers(60_000, size=num_rows).tolist()
    pages = rng.zipf(1.6, num_rows).tolist()
    countries = rng.choice(["UA", "ua", "PL"], num_rows).tolist()
    durations = rng.zipf(1.3, num_rows).tolist()
    rows = [
        view(n, users[n], pages[n], n * 3, countries[n], [1, None][n % 2], durations[n])
        for n in range(num_rows)
    ]
    anonymous_view = view(-1, None, 1, 20 * 86_400, country="", duration_ms=None)
    return save(tmp_path_factory.mktemp("crowd"), EVENTS, [*rows, anonymous_view])


@pytest.fixture(scope="module")
def views(data_dir):
    views = pd.read_parquet(f"{data_dir}/pv_events.parquet")
    return views.assign(country=views.country.str.upper(), day=views.created_at.dt.date)


def test_approx_top_pages_match_exact_ranking(spark, data_dir, views):
    exact_counts = (
        views.dropna(subset="user_id").groupby(["country", "page_id"]).user_id.nunique()
    )
    assert exact_counts.max() > 2 * 2**SKETCH_LG_NOM_ENTRIES
    result = collect_sorted(approx_top_pages(spark, data_dir))
    assert [row[:3] for row in result] == [
        (country, n, n) for country in ("PL", "UA") for n in range(1, 6)
    ]
    assert [row[3] for row in result] == pytest.approx(
        [exact_counts[row[0], row[2]] for row in result], rel=0.04
    )


def test_estimates_are_unaffected_by_duplicates_and_partitioning(spark, data_dir):
    views_df = read_table(spark, data_dir, EVENTS)
    assert collect_sorted(
        estimate_top_pages(views_df.union(views_df).repartition(7))
    ) == collect_sorted(estimate_top_pages(views_df))


def test_every_date_range_is_estimated_from_stored_sketches(
    spark, data_dir, views, store
):
    result = collect_sorted(
        approx_range_unique_users(spark, data_dir, out_dir=store.path)
    )
    days = sorted(set(views.day))
    ranges = [
        (country, start, end)
        for country in ("", "PL", "UA")
        for start in days
        for end in days
        if start <= end
    ]
    exact_counts = [
        views.user_id[
            (views.country == country) & views.day.between(start, end)
        ].nunique()
        for country, start, end in ranges
    ]
    assert [row[:3] for row in result] == ranges
    assert [row[3] for row in result] == pytest.approx(exact_counts, rel=0.04)

    date_range = date(2025, 9, 16), date(2025, 9, 18)
    single_range_df = estimate_users_between(store.read(DAILY_USERS), *date_range)
    assert collect_sorted(single_range_df) == [
        (row[0], row[3]) for row in result if row[1:3] == date_range and row[3]
    ]


def test_date_ranges_are_generated_after_final_shuffle(spark):
    views_df = make_df(
        spark, EVENTS, [view(day, day % 20, 1, day * 86_400) for day in range(30)]
    )
    ranges_df = estimate_users_in_all_ranges(sketch_daily_users(views_df))
    assert "from_date" not in get_executed_plan(ranges_df).partition("Exchange")[2]
    actual = ranges_df.collect()
    assert len(actual) == 30 * 31 // 2
    assert all(
        row.estimated_users == min((row.to_date - row.from_date).days + 1, 20)
        for row in actual
    )


def test_percentiles_are_observed_values_within_rank_error(spark, data_dir, views):
    groups = (
        views.fillna({"device_id": -1}).groupby(["country", "device_id"]).duration_ms
    )
    result = (
        approx_duration_percentiles(spark, data_dir).fillna(-1, "device_id").collect()
    )
    assert len(result) == groups.ngroups
    for country, device_id, timed_views, *estimates in result:
        durations = groups.get_group((country, device_id)).dropna()
        assert timed_views == len(durations)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            if durations.empty:
                assert estimate is None
            else:
                assert (durations == estimate).any()
                assert (
                    (durations < estimate).mean() - 0.001
                    <= quantile
                    <= (durations <= estimate).mean() + 0.001
                )


def test_finds_all_frequent_urls_with_exact_counts(spark, data_root):
    counts = pd.read_parquet(f"{data_root}/sf0.1/pv.parquet").url.value_counts()
    expected = counts[counts >= 0.002 * counts.sum()]
    assert (
        dict(approx_frequent_urls(spark, f"{data_root}/sf0.1").collect())
        == expected.to_dict()
    )


def test_frequent_url_threshold_is_inclusive(spark):
    urls = [""] * 10 + [f"/{n}" for n in range(81)] + ["/nearly"] * 9 + [None] * 50
    views_df = columns(spark, [(url,) for url in urls], url="string")
    assert collect_sorted(find_frequent_urls(views_df, 0.1)) == [("", 10)]
