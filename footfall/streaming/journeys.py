"""Streaming sessionization and abandoned basket detection.

A late view can invalidate a stored row, so these streams use the stored table itself as their state.
Each micro-batch reads only the date partitions it can affect, filters them to its own users without
shuffling the other rows, and appends only the changes. Dates are handled as strings, because dates
adjacent to sentinel timestamps such as 9999-12-31 23:59:59 are outside Python's date range.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_overlap,
    coalesce,
    col,
    collect_set,
    concat_ws,
    explode,
    floor,
    lit,
    sequence,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from footfall.functions.times import to_epoch_seconds, from_epoch_seconds, add_seconds
from footfall.jobs import job
from footfall.operators.sessions import build_activity_spans, merge_spans
from footfall.operators.skew import join_dimension, bloom_filter_semi_join
from footfall.operators.views import get_page_ids_by_url, filter_signed_in
from footfall.schemas import EVENTS, PAGES, Table
from footfall.site import BASKET_URL, PAYMENT_URL, SESSION_GAP_SECONDS
from footfall.sources.scratch import materialize, materialize_with_aggregates
from footfall.sources.store import Store, Update
from footfall.streaming.changes import current_rows, record_changes
from footfall.streaming.feeds import process_available_data
from footfall.streaming.sink import store_writer

PAYMENT_WAIT_SECONDS = 1800

LIVE_SESSIONS = Table(
    "live_sessions",
    {
        "user_id": "bigint",
        "started_at": "timestamp_ntz",
        "ended_at": "timestamp_ntz",
        "views": "bigint",
        "total_duration_ms": "bigint",
        "change": "int",
        "end_date": "date",
    },
    partition_by=("end_date",),
)
ABANDONED_BASKETS = Table(
    "abandoned_baskets",
    {
        "id": "bigint",
        "user_id": "bigint",
        "country": "string",
        "created_at": "timestamp_ntz",
        "slot": "string",
        "change": "int",
        "slot_date": "date",
    },
    partition_by=("slot_date",),
)
PAID_SLOTS = Table(
    "paid_slots",
    {
        "slot": "string",
        "paid_until": "timestamp_ntz",
        "paid_from": "timestamp_ntz",
        "slot_date": "date",
    },
    partition_by=("slot_date",),
)


def sessions_writer(
    views: DataFrame, store: Store, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataStreamWriter:
    """Merge each micro-batch into the stored sessions. A late view can extend a session or merge two sessions."""

    def merge_batch(update: Update, batch_df: DataFrame) -> None:
        spans_df = materialize(build_activity_spans(batch_df, gap_seconds))
        end_dates = _find_mergeable_end_dates(update, spans_df, gap_seconds)
        existing_df = materialize(
            current_rows(
                bloom_filter_semi_join(
                    update.read(LIVE_SESSIONS, end_dates), spans_df, "user_id"
                )
            )
        )
        merged_df = merge_spans(
            existing_df.drop("end_date").unionByName(spans_df), gap_seconds
        )
        record_changes(
            update,
            LIVE_SESSIONS,
            existing_df,
            merged_df.withColumn("end_date", col("ended_at").cast("date")),
        )

    return store_writer(views, store, "sessions", merge_batch)


def _find_mergeable_end_dates(
    update: Update, spans_df: DataFrame, gap_seconds: int
) -> set[str]:
    """Return the end dates of the stored sessions that the new spans could merge with.

    This prunes partitions, so a view that arrives a year late is merged with its own day, not every day since.
    """
    padded_dates = _date_range(
        add_seconds(col("started_at"), -gap_seconds),
        add_seconds(col("ended_at"), gap_seconds),
    )
    affected_dates = {
        day for [day] in spans_df.select(explode(padded_dates)).distinct().collect()
    }
    later_dates = {
        day
        for day in update.partitions(LIVE_SESSIONS) - affected_dates
        if affected_dates and day > min(affected_dates)
    }
    if not later_dates:
        return affected_dates
    # Session length is unbounded, so a session ending on any later date can still overlap an affected date.
    overlaps_affected = arrays_overlap(
        _date_range(col("started_at"), col("ended_at")), lit(sorted(affected_dates))
    )
    long_sessions_df = update.read(LIVE_SESSIONS, later_dates).filter(overlaps_affected)
    return affected_dates | {
        day
        for [day] in long_sessions_df.select(col("end_date").cast("string"))
        .distinct()
        .collect()
    }


def _date_range(start: Column, end: Column) -> Column:
    return sequence(start.cast("date"), end.cast("date")).cast("array<string>")


def abandoned_baskets_writer(
    views: DataFrame, store: Store, wait_seconds: int = PAYMENT_WAIT_SECONDS
) -> DataStreamWriter:
    """Maintain the basket views that are not followed by a payment view from the same user within ``wait_seconds``.

    Each user's timeline is bucketed into slots of ``wait_seconds``. A payment covers its own slot up to the
    payment time, and the previous slot from ``wait_seconds`` before the payment. A slot therefore needs only
    two timestamps regardless of the number of payments, and a basket view joins to at most one row instead
    of all of its user's payments.
    """

    def reconcile_batch(update: Update, batch_df: DataFrame) -> None:
        page_ids = get_page_ids_by_url(update.read(PAGES), BASKET_URL, PAYMENT_URL)
        is_basket, is_payment = (
            col("page_id").isin(page_ids[url]) for url in (BASKET_URL, PAYMENT_URL)
        )
        event_time = col("created_at")
        boundary = col("mark")
        boundaries = when(
            is_payment, array(event_time, add_seconds(event_time, -wait_seconds))
        ).when(is_basket, array(event_time))
        slotted_df = (
            filter_signed_in(batch_df)
            .withColumn("mark", explode(boundaries))
            .withColumns(_time_slot_columns(boundary, wait_seconds))
        )
        slotted_df, slot_dates = materialize_with_aggregates(
            slotted_df, collect_set(col("slot_date").cast("string"))
        )

        paid_bounds = {
            "paid_until": when(boundary == event_time, boundary),
            "paid_from": when(boundary < event_time, boundary),
        }
        update.append(
            PAID_SLOTS,
            _merge_paid_intervals(
                slotted_df.filter(is_payment).withColumns(paid_bounds)
            ),
        )
        paid_slots_df = _merge_paid_intervals(
            bloom_filter_semi_join(
                update.read(PAID_SLOTS, slot_dates), slotted_df, "slot"
            )
        ).drop("slot_date")
        existing_df = materialize(
            current_rows(
                bloom_filter_semi_join(
                    update.read(ABANDONED_BASKETS, slot_dates), slotted_df, "slot"
                )
            )
        )
        baskets_df = existing_df.union(
            slotted_df.filter(is_basket).select(*existing_df.columns)
        )
        is_paid = coalesce(
            (event_time <= col("paid_until")) | (event_time >= col("paid_from")),
            lit(False),
        )
        record_changes(
            update,
            ABANDONED_BASKETS,
            existing_df,
            join_dimension(baskets_df, paid_slots_df, "slot").filter(~is_paid),
        )

    return store_writer(views, store, "abandoned_baskets", reconcile_batch)


def _time_slot_columns(timestamp: Column, slot_seconds: int) -> dict[str, Column]:
    slot_index = floor(to_epoch_seconds(timestamp) / slot_seconds)
    return {
        "slot": concat_ws(":", "user_id", slot_index),
        "slot_date": from_epoch_seconds(slot_index * slot_seconds).cast("date"),
    }


def _merge_paid_intervals(intervals_df: DataFrame) -> DataFrame:
    return intervals_df.groupBy("slot", "slot_date").agg(
        F.max("paid_until").alias("paid_until"), F.min("paid_from").alias("paid_from")
    )


@job
def stream_sessions(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    inbox: str | None = None
) -> DataFrame:
    """Sessionize a stream of views, extending and merging user sessions when views arrive late."""
    store = Store(spark, out_dir)
    process_available_data(
        store,
        sessions_writer,
        EVENTS.only("id", "user_id", "created_at", "duration_ms"),
        data_dir,
        inbox,
    )
    return current_rows(store.read(LIVE_SESSIONS)).drop("end_date")


@job
def stream_abandoned_baskets(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    inbox: str | None = None
) -> DataFrame:
    """Maintain a table of basket views that are not followed by a payment within 30 minutes."""
    store = Store(spark, out_dir).start_from(data_dir, PAGES)
    views = EVENTS.only("id", "user_id", "page_id", "country", "created_at")
    process_available_data(store, abandoned_baskets_writer, views, data_dir, inbox)
    return current_rows(store.read(ABANDONED_BASKETS)).drop("slot", "slot_date")
