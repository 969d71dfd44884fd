"""Tests for streaming jobs with out-of-order rows, restarts between files and crashes around a commit."""

import random
import uuid
from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from footfall.plans.star.migration import migrate_flat_to_star, rejected_views
from footfall.schemas import (
    EVENT_LOADS,
    EVENTS,
    FLAT_VIEWS,
    ORDERS,
    PAGES,
    REJECTED_VIEWS,
)
from footfall.session import SHUFFLE_PARTITIONS_SETTING, configured
from footfall.sources.store import Update
from footfall.sources.tables import read_table
from footfall.streaming import changes
from footfall.streaming.feeds import STATE_PARTITIONS_SETTING, state_partitions
from footfall.streaming.ingest import (
    EVENT_QUARANTINE,
    stream_drop_replays,
    stream_ingest_events,
    stream_migrate_views,
)
from footfall.streaming.journeys import (
    LIVE_SESSIONS,
    stream_abandoned_baskets,
    stream_sessions,
)
from footfall.streaming.orders import stream_order_report
from tests.awkward import write_edge_case_tables
from tests.support import (
    NOON,
    arrow_table,
    assert_matches_sql,
    get_input_files,
    flat_view,
    collect_sorted,
    save,
    view,
)

SECONDS_PER_DAY = 86_400


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def deliver(spark, data_dir, store, tmp_path):
    """Write rows to the input directory as one file, then run a stream until all available input is processed."""
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()

    def run(stream_job, table, rows):
        if rows:
            pq.write_table(
                arrow_table(table, rows), input_dir / f"{uuid.uuid4().hex}.parquet"
            )
        return stream_job(spark, data_dir, out_dir=store.path, inbox=str(input_dir))

    return run


@pytest.fixture
def deliver_with_a_crash(spark, data_dir, deliver, monkeypatch):
    """Stream a table in two random halves, crash just before or after the second commit, then restart."""

    def run(stream_job, table, crash_after_commit):
        rows = collect_sorted(read_table(spark, data_dir, table))
        original_commit = Update.commit
        random.Random(1).shuffle(rows)
        deliver(stream_job, table, rows[::2])

        def failing_commit(update):
            is_second_batch = 1 in update.positions.values()
            if crash_after_commit or not is_second_batch:
                original_commit(update)
            if is_second_batch:
                raise OSError("the machine is gone")

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="the machine is gone"
        ):
            patch.setattr(Update, "commit", failing_commit)
            deliver(stream_job, table, rows[1::2])
        return deliver(stream_job, table, [])

    return run


def test_stored_and_quarantined_rows_reconcile_with_input(
    spark, deliver_with_a_crash, data_dir, store
):
    stored_df = deliver_with_a_crash(
        stream_ingest_events, EVENT_LOADS, crash_after_commit=True
    )
    assert_matches_sql(stored_df, stream_ingest_events, data_dir)
    rejected_df = read_table(spark, data_dir, EVENT_LOADS).join(
        stored_df, "row_id", "left_anti"
    )
    assert (
        collect_sorted(store.read(EVENT_QUARANTINE))
        == collect_sorted(rejected_df)
        != []
    )


def test_deduplicates_replayed_views(spark, deliver_with_a_crash, data_dir):
    views_df = read_table(spark, data_dir, FLAT_VIEWS)
    deduplicated_df = deliver_with_a_crash(
        stream_drop_replays, FLAT_VIEWS, crash_after_commit=False
    )
    assert collect_sorted(deduplicated_df.drop("id")) == collect_sorted(
        views_df.drop("id").distinct()
    )
    assert set(collect_sorted(deduplicated_df)) <= set(collect_sorted(views_df))


def test_streaming_migration_matches_batch_migration(
    spark, deliver_with_a_crash, data_dir, store
):
    streamed_df = deliver_with_a_crash(
        stream_migrate_views, FLAT_VIEWS, crash_after_commit=False
    )
    assert collect_sorted(streamed_df.drop("page_id")) == collect_sorted(
        migrate_flat_to_star(spark, data_dir).drop("page_id")
    )
    assert collect_sorted(store.read(REJECTED_VIEWS)) == collect_sorted(
        rejected_views(read_table(spark, data_dir, FLAT_VIEWS))
    )
    original_pages = collect_sorted(read_table(spark, data_dir, PAGES))
    pages = collect_sorted(store.read(PAGES))
    assert pages[: len(original_pages)] == original_pages
    assert (
        len({row[0] for row in pages})
        == len({row[1] for row in pages})
        == len(pages)
        > len(original_pages)
    )


def test_late_view_merges_sessions_and_writes_only_affected_rows(deliver, store):
    three_day_session_views = [view(n, 1, 1, 1800 * n) for n in range(2, 147)]
    unrelated_views = [
        view(500, 2, 1),
        view(501, 2, 1, 9 * SECONDS_PER_DAY),
        view(502, 1, 1, -4 * 3600),
    ]
    deliver(
        stream_sessions,
        EVENTS,
        [view(0, 1, 1), *three_day_session_views, *unrelated_views],
    )
    previous_df = store.read(LIVE_SESSIONS)

    sessions_df = deliver(stream_sessions, EVENTS, [view(1, 1, 1, 1800)])
    assert collect_sorted(sessions_df.filter("views > 1")) == [
        (1, NOON, NOON + timedelta(hours=73), 147, 14_700)
    ]
    assert sessions_df.count() == 4 and get_input_files(previous_df) < get_input_files(
        sessions_df
    )
    appended_df = store.read(LIVE_SESSIONS).exceptAll(previous_df)
    assert collect_sorted(appended_df.select("views", "change")) == [
        (1, -1),
        (145, -1),
        (147, 1),
    ]


def test_daily_partition_is_compacted_at_write_threshold(deliver, store, monkeypatch):
    monkeypatch.setattr(changes, "COMPACT_AFTER_WRITES", 2)
    for batch_index in range(2):
        deliver(stream_sessions, EVENTS, [view(batch_index, 1, 1, batch_index)])
    assert collect_sorted(store.read(LIVE_SESSIONS).select("views", "change")) == [
        (2, 1)
    ]


def test_deduplication_does_not_scan_stored_views(deliver, store):
    paths = get_input_files(
        deliver(stream_drop_replays, FLAT_VIEWS, [flat_view(1, 1, "/")])
    )
    [data_file] = [path for path in paths if pq.read_metadata(path).num_rows]
    original_bytes = data_file.read_bytes()
    data_file.write_bytes(b"x" * len(original_bytes))
    deduplicated_df = deliver(
        stream_drop_replays, FLAT_VIEWS, [flat_view(2, 1, "/"), flat_view(3, None, "/")]
    )
    data_file.write_bytes(original_bytes)
    assert collect_sorted(deduplicated_df.select("id")) == [(1,), (3,)]


def test_max_timestamp_sentinel_forms_regular_session(deliver):
    max_timestamp = datetime(9999, 12, 31, 23, 59, 59)
    sessions_df = deliver(
        stream_sessions, EVENTS, [view(1, 7, 1, (max_timestamp - NOON).total_seconds())]
    )
    assert collect_sorted(sessions_df) == [(7, max_timestamp, max_timestamp, 1, 100)]


def test_ignores_uncommitted_input_files(deliver, tmp_path):
    save(
        tmp_path / "inbox" / "_temporary" / "0" / "task_1",
        ORDERS,
        [(1, "a", "5", "paid")],
    )
    assert (2, "Valid orders: 1") in collect_sorted(
        deliver(stream_order_report, ORDERS, [(2, "b", "7", "paid")])
    )


def test_two_streams_can_replay_same_table_into_same_store(spark, data_dir, store):
    for stream_job in (stream_sessions, stream_abandoned_baskets):
        assert_matches_sql(
            stream_job(spark, data_dir, out_dir=store.path), stream_job, data_dir
        )


def test_state_partitions_use_default_parallelism_unless_configured(spark):
    with configured(spark, {SHUFFLE_PARTITIONS_SETTING: "5000"}):
        assert state_partitions(spark) == spark.sparkContext.defaultParallelism
    with configured(spark, {STATE_PARTITIONS_SETTING: "64"}):
        assert state_partitions(spark) == 64


def test_replay_processes_new_rows_and_fails_on_deleted_rows(spark, store, tmp_path):
    def run_report(rows):
        return collect_sorted(
            stream_order_report(
                spark, save(tmp_path / str(len(rows)), ORDERS, rows), out_dir=store.path
            )
        )

    order = (5, "a", "10", "paid")
    assert (2, "Valid orders: 1") in run_report([order])
    assert (2, "Valid orders: 3") in run_report(
        [order, order, (None, "b", "7", "paid")]
    )
    with pytest.raises(ValueError, match="changed or gone"):
        run_report([order, order])
