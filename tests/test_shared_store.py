"""Tests for multiple jobs sharing one store. The invalid flat views here are synthetic."""

from datetime import date, datetime

import pyarrow.parquet as pq
import pytest
from footfall.plans.star.deletion import purge_old_views
from footfall.plans.star.layout import (
    cluster_views,
    maintain_clustered_views,
    write_clustered_views,
)
from footfall.plans.star.migration import (
    migrate_flat_to_star,
    migrate_new_views,
    migration_rejects,
)
from footfall.plans.star.repair import repair_rejected_views
from footfall.plans.star.spellings import merge_duplicate_pages
from footfall.plans.traffic.listings import lookup_views, page_history, user_history
from footfall.plans.traffic.top_pages import top_pages_star, top_pages_trailing_days
from footfall.schemas import (
    DEVICES,
    EVENT_LOADS,
    EVENTS,
    FLAT_LOADS,
    FLAT_VIEWS,
    PAGES,
    REJECTED_VIEWS,
)
from footfall.sources.store import Store
from footfall.sources.tables import read_table
from footfall.streaming.ingest import stream_migrate_views
from tests.support import (
    event_row,
    get_input_files,
    flat_view,
    make_df,
    page,
    collect_sorted,
    save,
    view,
)

SECONDS_PER_DAY = 86_400
OLD_TIMESTAMP = "2025-09-01 12:00:00"
# Two valid views, two that can be repaired and one that cannot. Views 2 and 4 are old enough to be purged.
FLAT_ROWS = [
    flat_view(1, 1, "/"),
    flat_view(2, 1, "/old", OLD_TIMESTAMP),
    flat_view(3, 2, "/", country="UKR"),
    flat_view(4, 2, "/", OLD_TIMESTAMP, country="UKR"),
    flat_view(5, 3, None),
]
RANKING_SQL = """
    SELECT url_text, count(DISTINCT user_id) FROM {0}.pv_events JOIN {0}.site_pages ON page_id = site_pages.id
    WHERE country = 'UA' AND pv_events.created_at BETWEEN '2025-09-15' AND '2025-09-17' GROUP BY url_text
"""


@pytest.fixture
def data_dir(tmp_path):
    input_dir = tmp_path / "data"
    save(input_dir, FLAT_VIEWS, FLAT_ROWS)
    save(input_dir, FLAT_LOADS, [(1, *flat_view(1, 9, "/"))])
    save(input_dir, DEVICES, [(1, "phone")])
    save(input_dir, PAGES, [page(1, "/"), page(2, "/pay")])
    save(
        input_dir,
        EVENT_LOADS,
        [
            event_row(1, 1, user_id=7),
            event_row(2, 2, user_id=8),
            event_row(3, 3, page_id=999),
        ],
    )
    views = [
        view(11, 1, 1),
        view(12, 1, 2, 3 * SECONDS_PER_DAY),
        view(13, 1, 1, -40 * SECONDS_PER_DAY),
        view(14, 5, 1, -3600, country=""),
    ]
    return save(input_dir, EVENTS, views)


@pytest.fixture
def run(spark, data_dir, store):
    return lambda job, **options: job(spark, data_dir, out_dir=store.path, **options)


def cluster_in_place(spark, data_dir, out_dir):
    return write_clustered_views(spark, out_dir, out_dir=out_dir)


def ids(df) -> list[int]:
    return sorted(row.id for row in df.collect())


@pytest.mark.parametrize(
    "jobs",
    [
        [
            migrate_flat_to_star,
            repair_rejected_views,
            migration_rejects,
            repair_rejected_views,
            purge_old_views,
        ],
        [
            repair_rejected_views,
            migrate_flat_to_star,
            cluster_in_place,
            purge_old_views,
            stream_migrate_views,
        ],
        [
            migration_rejects,
            stream_migrate_views,
            purge_old_views,
            migrate_flat_to_star,
            repair_rejected_views,
        ],
    ],
)
def test_job_order_never_duplicates_ids_or_restores_purged_rows(run, store, jobs):
    for job in jobs:
        run(job)
        stored_ids = ids(
            store.read(EVENTS)
            .select("id")
            .union(store.read(REJECTED_VIEWS).select("id"))
        )
        assert stored_ids == sorted(set(stored_ids))
    assert ids(store.read(EVENTS)) == [1, 3]
    assert collect_sorted(store.read(PAGES)) == [page(1, "/")]


def test_migration_reads_each_flat_view_once(spark, data_dir, store, at_scale):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    flat_views = read_table(spark, data_dir, FLAT_VIEWS).mapInArrow(
        count_rows, FLAT_VIEWS.ddl
    )
    for run_count in (1, 2):
        migrate_new_views(store, flat_views)
        assert rows_read.value == run_count * len(FLAT_ROWS)


def test_clustered_table_updates_incrementally_and_reads_prune_partitions(
    spark, run, store, tmp_path
):
    run(write_clustered_views)
    files_before = get_input_files(store.read(EVENTS))
    run(maintain_clustered_views, waves=2)
    assert {
        path.parts[-3] for path in get_input_files(store.read(EVENTS)) ^ files_before
    } == {"view_date=2025-09-15"}

    for path in get_input_files(store.snapshot().read(EVENTS, [date(2025, 8, 6)])):
        # Corrupt the file so that any read that does not prune it fails.
        path.write_bytes(b"x" * path.stat().st_size)
    assert collect_sorted(top_pages_star(spark, store.path)) == [
        (1, "/", 3),
        (2, "/pay", 1),
    ]
    assert collect_sorted(
        top_pages_trailing_days(spark, store.path).filter("country = 'UA'")
    )[0][3:5] == ("/", 3)
    assert (
        ids(user_history(spark, store.path))
        == ids(lookup_views(spark, store.path, user_id=1))
        == [11, 12]
    )
    assert ids(page_history(spark, store.path, url="/")) == [11, 14, 15, 16]
    store_copy = Store(spark, str(tmp_path / "copy")).start_from(
        store.path, EVENTS, PAGES
    )
    assert collect_sorted(top_pages_star(spark, store_copy.path)) == [
        (1, "/", 3),
        (2, "/pay", 1),
    ]


def test_purge_of_clustered_table_rewrites_only_cutoff_partition(run, store):
    run(write_clustered_views)
    later_files = get_input_files(store.snapshot().read(EVENTS, [date(2025, 9, 18)]))
    assert collect_sorted(
        run(purge_old_views, cutoff=datetime(2025, 9, 15, 11, 30))
    ) == [(1, 2, 1, False), (2, 0, 1, False)]
    assert ids(store.read(EVENTS)) == [11, 12]
    assert later_files and later_files < get_input_files(store.read(EVENTS))


def test_bloom_filter_size_scales_with_file_row_count(spark, data_root, store):
    write_clustered_views(spark, f"{data_root}/sf0.01", out_dir=store.path)
    assert (
        sum(path.stat().st_size for path in get_input_files(store.read(EVENTS)))
        < 5_000_000
    )
    high_cardinality_views = make_df(
        spark, EVENTS, [view(n, n, 1) for n in range(80_000)]
    )
    for path in get_input_files(cluster_views(store.update(), high_cardinality_views)):
        footer = pq.read_metadata(path)
        data_bytes = sum(
            footer.row_group(0).column(i).total_compressed_size
            for i in range(footer.num_columns)
        )
        filter_bytes = path.stat().st_size - footer.serialized_size - data_bytes
        assert footer.num_rows < filter_bytes < 4 * footer.num_rows


def test_merging_duplicate_pages_is_idempotent_and_preserves_views(
    spark, store, tmp_path
):
    urls = [
        "/Item/É",
        "/item/é/ ?from=x",
        "/item/é#top",
        "/find?text=a",
        "/FIND?text=b",
        "/",
        "?q",
    ]
    save(tmp_path / "data", PAGES, [page(*entry) for entry in enumerate(urls, 1)])
    data_dir = save(
        tmp_path / "data",
        EVENTS,
        [view(1, 9, 1), view(2, 9, 2), view(3, None, 3), view(4, 9, 999)],
    )
    first, second = (
        collect_sorted(merge_duplicate_pages(spark, data_dir, out_dir=store.path))
        for _ in range(2)
    )
    assert first[:3] == [(1, 1, 1, 3, 1), (2, 1, 1, 0, 0), (3, 1, 1, 0, 0)]
    assert [row[:2] for row in first[3:]] == [(4, 4), (5, 5), (6, 6), (7, 6)]
    assert second == [(1, 1, 3, 3, 1), *first[3:6]]
    assert collect_sorted(store.read(EVENTS)) == [
        view(1, 9, 1),
        view(2, 9, 1),
        view(3, None, 1),
        view(4, 9, 999),
    ]
