"""Tests for the jobs that build and maintain the star schema, including store state after reruns and failures."""

from datetime import date, datetime, timezone

import pandas as pd
import pyarrow.parquet as pq
import pytest
from footfall.plans.quality.checks import check_star_integrity
from footfall.plans.quality.replays import deduplicate_views
from footfall.plans.star.daily_summary import DAILY_SUMMARY, update_daily_summary
from footfall.plans.star.deletion import delete_pages, purge_before
from footfall.plans.star.devices import seed_devices
from footfall.plans.star.layout import cluster_views
from footfall.plans.star.migration import validate_views, migrate_flat_to_star
from footfall.plans.star.pages import (
    insert_ignore_pages,
    merge_new_pages,
    insert_page_offers,
    register_urls,
)
from footfall.plans.star.repair import repair_rejected_views
from footfall.plans.star.setup import create_flat_store
from footfall.plans.traffic.listings import lookup_views
from footfall.plans.traffic.top_pages import rank_urls, top_pages_star
from footfall.schemas import (
    DEVICES,
    EVENT_LOADS,
    EVENTS,
    FLAT_VIEWS,
    PAGE_DELETES,
    PAGE_OFFERS,
    PAGES,
    REJECTED_VIEWS,
)
from footfall.site import REPORT_END, REPORT_START
from footfall.sources.tables import read_table
from tests.awkward import write_edge_case_tables
from tests.support import (
    NOON,
    TaskFailure,
    inject_task_failure,
    get_input_files,
    populate_table,
    flat_view,
    make_df,
    page,
    get_executed_plan,
    collect_sorted,
    save,
    view,
)

SECONDS_PER_DAY = 86_400


def test_migration_is_idempotent_and_produces_valid_star_schema(
    spark, data_root, store
):
    data_dir = f"{data_root}/sf0.001"
    flat_views = read_table(spark, data_dir, FLAT_VIEWS)
    facts = collect_sorted(migrate_flat_to_star(spark, data_dir, out_dir=store.path))
    pages = collect_sorted(store.read(PAGES))
    assert (
        collect_sorted(migrate_flat_to_star(spark, data_dir, out_dir=store.path))
        == facts
    )
    assert collect_sorted(store.read(PAGES)) == pages

    processed_ids = (
        store.read(EVENTS).select("id").union(store.read(REJECTED_VIEWS).select("id"))
    )
    assert collect_sorted(processed_ids) == collect_sorted(flat_views.select("id"))
    assert (
        check_star_integrity(spark, store.path).where("broken_rows > 0").collect() == []
    )

    flat_ranking = rank_urls(
        validate_views(flat_views).where("reasons = ''"),
        "UA",
        REPORT_START,
        REPORT_END,
        k=1000,
    )
    star_ranking = top_pages_star(
        spark, store.path, k=1000, count_anonymous=False
    ).drop("page_id")
    assert collect_sorted(star_ranking) == collect_sorted(flat_ranking) != []


def test_only_unambiguous_rejects_are_repaired(spark, store, tmp_path):
    # The invalid values in these views are synthetic.
    repairable = [
        flat_view(1, 1, "/", "2025-09-15T12:00:00.250Z", country="UKR"),
        flat_view(2, -1, "/new", "15.09.2025 12:00", country="ua ", duration_ms=-5),
    ]
    unrepairable = [
        flat_view(3, -1, "/", "2025-09-15"),
        flat_view(4, 1, "/", country="XYZ"),
        flat_view(5, 1, None),
    ]
    save(
        tmp_path / "data",
        FLAT_VIEWS,
        [flat_view(0, 1, "/"), *repairable, *unrepairable],
    )
    save(tmp_path / "data", DEVICES, [(1, "phone")])
    data_dir = save(tmp_path / "data", PAGES, [page(1, "/")])

    migrate_flat_to_star(spark, data_dir, out_dir=store.path)
    assert [
        repair_rejected_views(spark, data_dir, out_dir=store.path).count()
        for _ in range(2)
    ] == [2, 0]
    assert collect_sorted(store.read(EVENTS)) == [
        view(0, 1, 1),
        view(1, 1, 1),
        view(2, None, 2, duration_ms=None),
    ]
    assert collect_sorted(store.read(REJECTED_VIEWS).drop("reasons")) == unrepairable


def test_register_urls_assigns_sequential_ids_and_is_idempotent(spark, store):
    populate_table(store, PAGES, [page(7, "/b")])
    views = make_df(
        spark,
        FLAT_VIEWS,
        [
            flat_view(n, 1, url)
            for n, url in enumerate(["/b", "/c", "/B", "/c", "", None])
        ],
    )
    for as_of in (NOON, None):
        with store.update() as update:
            register_urls(update, views, as_of)
    new_pages = [
        (*page(page_id, url)[:3], NOON)
        for page_id, url in enumerate(["", "/B", "/c"], 8)
    ]
    assert collect_sorted(store.read(PAGES)) == [page(7, "/b"), *new_pages]


def test_merged_pages_get_current_timestamp(spark, tmp_path):
    save(tmp_path, PAGES, [])
    [new_page] = merge_new_pages(
        spark, save(tmp_path, FLAT_VIEWS, [flat_view(1, 1, "/")])
    ).collect()
    assert (
        0
        <= (
            datetime.now(timezone.utc)
            - new_page.created_at.replace(tzinfo=timezone.utc)
        ).total_seconds()
        < 300
    )


def test_seed_devices_skips_existing_ids_and_names(store):
    assert [row.is_new for row in seed_devices(store).collect()] == [True] * 4
    devices = seed_devices(store, {1: "tv", 9: "mobile", 5: "watch"})
    assert collect_sorted(devices.where("is_new")) == [(5, "watch", True)]
    assert collect_sorted(seed_devices(store)) == [
        (*device, False) for device in collect_sorted(store.read(DEVICES))
    ]


@pytest.mark.parametrize("tables", ["ordinary", "awkward"])
def test_insert_ignore_pages_matches_sequential_inserts(
    spark, data_root, store, tmp_path, tables
):
    data_dir = (
        f"{data_root}/sf0.1"
        if tables == "ordinary"
        else write_edge_case_tables(tmp_path / "data")
    )
    pages = dict(read_table(spark, data_dir, PAGES).select("id", "url_text").collect())
    urls, expected = set(pages.values()), []
    for row_id, page_id, url in collect_sorted(
        read_table(spark, data_dir, PAGE_OFFERS)
    ):
        is_invalid = page_id is None or url is None or len(url) > 1024
        checks = {
            "invalid": is_invalid,
            "id_taken": page_id in pages,
            "url_taken": url in urls,
            "inserted": True,
        }
        expected.append(
            (
                row_id,
                page_id,
                next(outcome for outcome, applies in checks.items() if applies),
            )
        )
        if expected[-1][2] == "inserted":
            pages[page_id] = url
            urls.add(url)

    assert (
        collect_sorted(insert_ignore_pages(spark, data_dir, out_dir=store.path))
        == expected
    )
    assert (
        insert_page_offers(store, read_table(spark, data_dir, PAGE_OFFERS))
        .where("outcome = 'inserted'")
        .isEmpty()
    )
    assert [row[:3] for row in collect_sorted(store.read(PAGES))] == [
        page(*entry)[:3] for entry in sorted(pages.items())
    ]


def test_pages_are_deleted_only_by_accepted_requests(spark, store):
    populate_table(store, PAGES, [page(n, f"/{n}") for n in range(1, 5)])
    populate_table(store, EVENTS, [view(1, 1, 4)])
    requests = make_df(
        spark,
        PAGE_DELETES,
        [(1, 2), (1, 3), (1, 4), (2, 3), (2, 3), (2, None), (3, 999)],
    )
    with pytest.raises(TaskFailure):
        delete_pages(store, inject_task_failure(requests, "request_id = 3"))
    assert store.read(PAGES).count() == 4
    outcomes = [(1, 3, 1, "refused", 0), (2, 1, 0, "done", 1), (3, 0, 0, "done", 0)]
    assert collect_sorted(delete_pages(store, requests)) == outcomes
    assert [row[0] for row in collect_sorted(store.read(PAGES))] == [1, 2, 4]


def test_purge_is_idempotent(store):
    populate_table(store, PAGES, [page(n, f"/{n}") for n in (1, 2, 3)])
    populate_table(
        store,
        EVENTS,
        [view(1, 1, 1), view(2, 1, 1, -1), view(3, 1, 2, -1), view(4, 1, 999, -1)],
    )
    assert collect_sorted(purge_before(store, NOON)) == [
        (1, 1, 1, False),
        (2, 1, 0, True),
        (3, 0, 0, True),
    ]
    assert collect_sorted(purge_before(store, NOON)) == [(1, 0, 1, False)]
    assert (collect_sorted(store.read(EVENTS)), collect_sorted(store.read(PAGES))) == (
        [view(1, 1, 1)],
        [page(1, "/1")],
    )


def test_late_views_update_only_their_daily_summary_partition(spark, store):
    monday = date(2025, 9, 15)
    tuesday = date(2025, 9, 16)
    update_daily_summary(
        store,
        make_df(
            spark,
            EVENTS,
            [view(1, 7, 1), view(2, None, 1), view(3, 7, 1, SECONDS_PER_DAY)],
        ),
    )
    tuesday_files = get_input_files(store.snapshot().read(DAILY_SUMMARY, [tuesday]))
    late_views = make_df(
        spark,
        EVENTS,
        [
            view(4, 7, 1, country="ua"),
            view(5, None, 1),
            view(6, 8, 1, duration_ms=None),
        ],
    )
    for _ in range(2):
        update_daily_summary(store, late_views)
    assert collect_sorted(store.read(DAILY_SUMMARY)) == [
        (monday, "UA", 1, 5, 3, 400),
        (tuesday, "UA", 1, 1, 1, 100),
    ]
    assert (
        get_input_files(store.snapshot().read(DAILY_SUMMARY, [tuesday]))
        == tuesday_files
    )


def test_clustered_read_prunes_partitions_by_country_and_date(spark, store, tmp_path):
    countries = ["UA", "ua", "PL", "", "я/"]
    rows = [
        view(
            n,
            n,
            -n % 7,
            n * 7919 % 50 * SECONDS_PER_DAY // 10,
            countries[n % 5 * (n % 3) % 5],
        )
        for n in range(300)
    ]
    data_dir = save(tmp_path / "data", EVENTS, rows)
    views = read_table(spark, data_dir, EVENTS)
    with store.update() as update:
        paths = get_input_files(cluster_views(update, views))
    with pytest.raises(TaskFailure), store.update() as update:
        cluster_views(update, inject_task_failure(views, "id = 5"))
    assert collect_sorted(store.read(EVENTS)) == rows

    start = datetime(2025, 9, 16, 6)
    end = datetime(2025, 9, 17, 18)
    for path in paths:
        file_df = pq.ParquetFile(path).read().to_pandas()
        assert pd.MultiIndex.from_frame(
            file_df[["created_at", "page_id"]]
        ).is_monotonic_increasing
        if (
            file_df.country[0].upper() != "UA"
            or not start.date() <= file_df.created_at[0].date() <= end.date()
        ):
            # Corrupt the file so that any read that does not prune it fails.
            path.write_bytes(b"x" * path.stat().st_size)
    filters = {"country": "ua", "start": str(start), "end": str(end)}
    expected = collect_sorted(lookup_views(spark, data_dir, **filters))
    actual = lookup_views(spark, store.path, **filters)
    assert collect_sorted(actual) == expected != []
    assert "epoch_second" in get_executed_plan(actual)


def test_recreating_store_overwrites_rows(spark, tmp_path):
    for count in (3, 2):
        rows = [flat_view(n, None, "", "junk") for n in range(count)]
        create_flat_store(
            spark,
            save(tmp_path / str(count), FLAT_VIEWS, rows),
            database="set_up_twice",
        )
    assert collect_sorted(spark.sql("SELECT * FROM set_up_twice.pv")) == rows


def test_creating_store_never_drops_managed_table(spark, tmp_path):
    spark.sql("CREATE DATABASE already_in_use")
    spark.range(3).write.saveAsTable("already_in_use.pv")
    with pytest.raises(ValueError, match="managed table"):
        create_flat_store(
            spark, save(tmp_path, FLAT_VIEWS, []), database="already_in_use"
        )
    assert spark.table("already_in_use.pv").count() == 3


def test_deduplication_is_idempotent(spark):
    views = make_df(
        spark,
        FLAT_VIEWS,
        [flat_view(3, None, None), flat_view(2, None, None), flat_view(1, None, "")],
    )
    deduplicated = deduplicate_views(views)
    assert collect_sorted(deduplicated.select("id", "copies")) == [(1, 1), (2, 2)]
    assert collect_sorted(
        deduplicate_views(deduplicated).drop("copies")
    ) == collect_sorted(deduplicated.drop("copies"))
