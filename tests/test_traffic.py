"""Tests for traffic reports, using tables small enough to verify by hand."""

import math
from datetime import timedelta

import pandas as pd
import pytest

from footfall.plans.traffic import url_reports
from footfall.plans.traffic.audiences import compare_audiences
from footfall.plans.traffic.listings import (
    enrich_views,
    find_pages_by_prefix,
    lookup_views,
    sample_by_user,
    sample_users,
    scan_table,
    view_details,
    get_page_views,
)
from footfall.plans.traffic.top_pages import (
    rank_pages,
    rank_urls,
    top_pages_flat,
    top_pages_star,
)
from footfall.plans.traffic.url_reports import find_case_variants
from footfall.schemas import DEVICES, EVENTS, FLAT_VIEWS, PAGES
from footfall.session import configured
from footfall.sources.tables import read_table, read_tables
from tests.support import NOON, flat_view, make_df, page, collect_sorted, save, view

HOUR, DAY = 3600, 86_400
SEPTEMBER = ("2025-09-01", "2025-09-30 23:59:59")


@pytest.fixture(scope="module")
def shop(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("shop")
    urls = {
        1: "/home",
        2: "/about",
        4: "/product/42",
        5: "/product/7",
        6: "/100%_off",
        7: "/100x-off",
    }
    save(data_dir, PAGES, [page(*entry) for entry in urls.items()])
    save(data_dir, DEVICES, [(1, "desktop"), (2, "mobile")])
    flat_views = [
        flat_view(1, 1, "/product/42"),
        flat_view(2, 2, "/product/42", country="ua"),
        flat_view(3, 1, "/home", country="PL"),
        flat_view(4, 3, "/product/7", "2025-9-16 9:1:0"),
    ]
    views = [
        view(1, 1, 1),
        view(3, 7, 4, HOUR, device_id=2),
        view(2, 2, 4, HOUR, device_id=99),
        view(4, 1, 2, DAY, country="PL", device_id=None),
        view(5, 3, 5, DAY + HOUR),
        view(6, 4, 4, 5 * DAY),
        view(7, 4, 999, 6 * DAY),
    ]
    save(data_dir, FLAT_VIEWS, flat_views)
    return save(data_dir, EVENTS, views)


def listed(df) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def test_top_pages_are_sorted_by_user_count_descending(spark, shop):
    assert listed(top_pages_flat(spark, shop)) == [
        ("/product/42", 2),
        ("/product/7", 1),
    ]
    assert listed(top_pages_star(spark, shop)) == [
        (4, "/product/42", 2),
        (1, "/home", 1),
        (5, "/product/7", 1),
    ]


def test_top_pages_apply_country_date_range_and_limit(spark, shop):
    assert listed(top_pages_flat(spark, shop, country="pl")) == [("/home", 1)]
    assert listed(top_pages_star(spark, shop, end="2025-09-30", k=1)) == [
        (4, "/product/42", 3)
    ]


def test_only_star_schema_counts_anonymous_views_as_one_user(spark):
    visits = [(1, 1), (1, 1), (1, None), (1, None), (2, None)]
    flat_df = make_df(
        spark,
        FLAT_VIEWS,
        [
            flat_view(n, user_id, f"/{page_id}")
            for n, (page_id, user_id) in enumerate(visits)
        ],
    )
    events_df = make_df(
        spark,
        EVENTS,
        [view(n, user_id, page_id) for n, (page_id, user_id) in enumerate(visits)],
    )
    star_args = (
        events_df,
        make_df(spark, PAGES, [page(1, "/1"), page(2, "/2")]),
        "UA",
        *SEPTEMBER,
    )
    assert listed(rank_urls(flat_df, "UA", *SEPTEMBER)) == [("/1", 1), ("/2", 0)]
    assert listed(rank_pages(*star_args)) == [(1, "/1", 2), (2, "/2", 1)]
    assert listed(rank_pages(*star_args, count_anonymous=False)) == [
        (1, "/1", 1),
        (2, "/2", 0),
    ]


def test_ties_are_broken_by_url_code_point_with_nulls_last(spark):
    urls = ["", "/Z", "/a", "/ｚ", "/\U0001f9ed", None]
    flat_df = make_df(
        spark,
        FLAT_VIEWS,
        [flat_view(n, 1, url) for n, url in enumerate(reversed(urls))],
    )
    assert [
        row.url for row in rank_urls(flat_df, "UA", *SEPTEMBER, k=6).collect()
    ] == urls


def test_collation_groups_case_and_accent_variants_of_url(spark):
    visits = [(1, "/cafe"), (1, "/Cafe"), (2, "/café"), (3, "/cafe ")]
    flat_df = make_df(
        spark, FLAT_VIEWS, [flat_view(n, *visit) for n, visit in enumerate(visits)]
    )
    assert listed(rank_urls(flat_df, "UA", *SEPTEMBER, collation="UNICODE_CI_AI")) == [
        ("/Cafe", 2),
        ("/cafe ", 1),
    ]


def test_top_page_missing_from_dimension_is_dropped_without_replacement(spark):
    views_df = make_df(
        spark, EVENTS, [view(1, 1, 999), view(2, 2, 999), view(3, 1, 1), view(4, 1, 2)]
    )
    pages_df = make_df(spark, PAGES, [page(1, "/1"), page(2, "/2")])
    assert listed(rank_pages(views_df, pages_df, "UA", *SEPTEMBER, k=2)) == [
        (1, "/1", 1)
    ]


def test_time_range_is_inclusive_regardless_of_zero_padding(spark, tmp_path):
    start = "2025-09-05 01:02:03"
    end = "2025-10-01 00:00:00"
    included = [start, "2025-9-5 1:2:3", "2025-09-10 00:00:00", "2025-10-1 0:0:0", end]
    excluded = [
        "2025-09-05 01:02:02",
        "2025-9-5 1:2:2",
        "2025-10-01 00:00:01",
        "2025-09-31 00:00:00",
        "2025-9-10",
        None,
    ]
    data_dir = save(
        tmp_path,
        FLAT_VIEWS,
        [
            flat_view(n, 1, "/", timestamp)
            for n, timestamp in enumerate(included + excluded)
        ],
    )
    result_df = lookup_views(spark, data_dir, start=start, end=end, flat=True).orderBy(
        "id"
    )
    assert [row.created_at for row in result_df.collect()] == included


def test_filters_views_by_country_user_or_page(spark, shop):
    def collect_ids(df):
        return sorted(row.id for row in df.collect())

    views_df, pages_df = read_tables(spark, shop, EVENTS, PAGES)
    assert collect_ids(lookup_views(spark, shop, user_id=1)) == [1, 4]
    assert collect_ids(lookup_views(spark, shop, user_id=1, country="pl")) == [4]
    assert collect_ids(
        get_page_views(
            views_df, pages_df, "/product/42", NOON, NOON + timedelta(hours=1)
        )
    ) == [2, 3]
    assert (
        collect_ids(get_page_views(views_df, pages_df, "/Product/42", *SEPTEMBER)) == []
    )


def test_prefix_search_treats_wildcards_as_literals(spark, shop):
    assert [
        row.id for row in find_pages_by_prefix(spark, shop, prefix="/100%_").collect()
    ] == [6]


def test_view_details_keeps_unmatched_devices_and_drops_unmatched_pages(spark, shop):
    details_df = view_details(spark, shop).select("event_id", "device_name")
    assert listed(details_df) == [
        (6, "desktop"),
        (5, "desktop"),
        (4, None),
        (2, None),
        (3, "mobile"),
        (1, "desktop"),
    ]


def test_enriched_views_are_sorted_across_partitions(spark, data_root, at_scale):
    rows = enrich_views(
        *read_tables(spark, f"{data_root}/sf0.001", EVENTS, PAGES, DEVICES)
    ).collect()
    assert rows == sorted(rows, key=lambda row: (NOON - row.event_time, row.event_id))


def test_sampling_keeps_all_views_per_user_and_is_independent_of_other_rows(
    spark, data_root
):
    data_dir = f"{data_root}/sf0.1"
    views_pdf = pd.read_parquet(f"{data_dir}/pv_events.parquet")
    sample_pdf = sample_users(spark, data_dir).toPandas()
    user_count = views_pdf.user_id.nunique()
    assert sorted(sample_pdf.id) == sorted(
        views_pdf.id[
            views_pdf.user_id.notna() & views_pdf.user_id.isin(sample_pdf.user_id)
        ]
    )
    assert abs(sample_pdf.user_id.nunique() - user_count / 10) <= math.sqrt(user_count)
    country_sample_df = sample_by_user(
        read_table(spark, data_dir, EVENTS).where("country = 'PL'").repartition(3), 0.1
    )
    assert sorted(country_sample_df.toPandas().id) == sorted(
        sample_pdf.id[sample_pdf.country == "PL"]
    )


def test_audience_comparison_includes_page_pairs_with_no_overlap(spark):
    visits = [(1, 10), (2, 10), (2, 10), (2, 20), (3, 30), (None, 40)]
    views_df = make_df(
        spark,
        EVENTS,
        [view(n, user_id, page_id) for n, (user_id, page_id) in enumerate(visits)],
    )
    expected = [(10, 20, 2, 1, 1, 0.5), (10, 30, 2, 1, 0, 0.0), (20, 30, 1, 1, 0, 0.0)]
    assert collect_sorted(compare_audiences(views_df, 50)) == expected


def test_scan_rejects_unknown_table(spark, shop):
    with pytest.raises(ValueError, match="pv_events"):
        scan_table(spark, shop, table="visits")


def count_shuffled_rows(node) -> int:
    """Return the total shuffle records written by an executed plan node and its descendants."""
    node_rows = (
        node.longMetric("shuffleRecordsWritten").value()
        if node.nodeName() == "Exchange"
        else 0
    )
    return node_rows + sum(
        count_shuffled_rows(node.children().apply(i))
        for i in range(node.children().size())
    )


def test_users_of_urls_without_case_variants_are_not_shuffled(spark, at_scale):
    non_variant_views = [flat_view(n, n, f"/item/{n % 10}") for n in range(5000)]
    views_df = make_df(
        spark,
        FLAT_VIEWS,
        [*non_variant_views, flat_view(5000, 1, "/pay"), flat_view(5001, 1, "/Pay")],
    )
    with configured(spark, {"spark.sql.adaptive.enabled": "false"}):
        variants_df = find_case_variants(views_df)
        assert collect_sorted(variants_df) == [("/pay", 2, "/Pay", 2, 1)]
    assert (
        0 < count_shuffled_rows(variants_df._jdf.queryExecution().executedPlan()) < 500
    )


@pytest.mark.parametrize("is_filter_full", [False, True])
def test_case_variants_are_exact_for_edge_cases(spark, monkeypatch, is_filter_full):
    if is_filter_full:
        monkeypatch.setattr(url_reports, "_VARIANT_FILTER_WORDS", 1)
    edge_cases = [
        (1, None),
        (1, ""),
        (None, "/a"),
        (None, "/A"),
        (1, "/é"),
        (1, "/é"),
        (1, "/É"),
        (2, "/é"),
        (3, "/É "),
    ]
    item_visits = [
        (n, f"/{prefix}/{n}")
        for n in range(300)
        for prefix in ("item", "Item", "single")
    ]
    views_df = make_df(
        spark,
        FLAT_VIEWS,
        [flat_view(1, user_id, url) for user_id, url in edge_cases + item_visits],
    )
    expected = [(f"/item/{n}", 2, f"/Item/{n}", 2, 1) for n in range(300)]
    assert collect_sorted(find_case_variants(views_df)) == sorted(
        [*expected, ("/a", 2, "/A", 2, 0), ("/é", 2, "/é", 4, 2)]
    )
    assert collect_sorted(find_case_variants(views_df.limit(0))) == []
