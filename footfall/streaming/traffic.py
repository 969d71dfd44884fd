"""Streaming traffic metrics. Spark's state store tracks seen users, so a batch's cost depends only on its size."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    current_timestamp,
    max_by,
    upper,
)
from pyspark.sql.streaming import DataStreamWriter

from footfall.functions.times import hour_start
from footfall.jobs import job
from footfall.operators.views import with_country_and_date, total_duration
from footfall.plans.traffic.top_pages import rank_pages_per_group
from footfall.schemas import EVENTS, PAGES, Table
from footfall.site import TOP_PAGES
from footfall.sources.scratch import materialize_with_aggregates
from footfall.sources.store import Store, Update
from footfall.streaming.feeds import process_available_data, deduplicate_within_batches
from footfall.streaming.sink import store_writer

LIVE_TOP_PAGES = Table(
    "live_top_pages",
    {
        "country": "string",
        "place": "int",
        "page_id": "bigint",
        "url": "string",
        "unique_users": "bigint",
    },
)
HOURLY_TRAFFIC = Table(
    "hourly_traffic",
    {
        "hour_start": "timestamp_ntz",
        "country": "string",
        "views": "bigint",
        "anonymous_views": "bigint",
        "known_users": "bigint",
        "total_duration_ms": "bigint",
        "view_date": "date",
    },
    partition_by=("view_date",),
)
_HOUR_KEY = ("view_date", "hour_start", "country")


def top_pages_writer(
    views: DataFrame, store: Store, k: int = TOP_PAGES
) -> DataStreamWriter:
    """Publish each country's top ``k`` pages by unique users after every batch.

    Counts never decrease, so only the previous top pages and the pages updated by the batch need to be ranked.
    """
    visits = views.select(upper("country").alias("country"), "page_id", "user_id")
    visits = deduplicate_within_batches(visits, visits.columns).dropDuplicates()
    user_counts = visits.groupBy("country", "page_id").agg(
        count("*").alias("unique_users")
    )

    def publish_top_pages(update: Update, batch_df: DataFrame) -> None:
        candidates = (
            update.read(LIVE_TOP_PAGES).select(*batch_df.columns).union(batch_df)
        )
        latest_counts = candidates.groupBy("country", "page_id").agg(
            F.max("unique_users").alias("unique_users")
        )
        update.replace(
            LIVE_TOP_PAGES,
            rank_pages_per_group(latest_counts, update.read(PAGES), ["country"], k),
        )

    return store_writer(user_counts, store, "top_pages", publish_top_pages, "update")


def hourly_traffic_writer(views: DataFrame, store: Store) -> DataStreamWriter:
    """Upsert the hours updated by each batch, regardless of age. Only the affected date partitions are rewritten."""
    time_columns = {
        "hour_start": hour_start(col("created_at")),
        "batch_time": current_timestamp(),
    }
    hourly_views = with_country_and_date(views).withColumns(time_columns)
    # One state row per hour holds the running totals. One per hour and user identifies new users: all of their
    # views have the current batch timestamp, which Spark logs with the offsets and reuses on a retry.
    aggregates = hourly_views.groupingSets(
        [_HOUR_KEY, (*_HOUR_KEY, "user_id")], *_HOUR_KEY, "user_id"
    ).agg(
        count("*").alias("views"),
        count_if(col("user_id").isNull()).alias("anonymous_views"),
        total_duration(),
        (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
    )
    changes = aggregates.withColumn(
        "known_users", (col("is_new") & col("user_id").isNotNull()).cast("bigint")
    )

    def upsert_batch(update: Update, batch_df: DataFrame) -> None:
        batch_totals, dates = materialize_with_aggregates(
            _merge_hourly_totals(batch_df), collect_set("view_date")
        )
        update.replace(
            HOURLY_TRAFFIC,
            _merge_hourly_totals(
                update.read(HOURLY_TRAFFIC, dates).unionByName(batch_totals)
            ),
            dates,
        )

    return store_writer(changes, store, "hourly_traffic", upsert_batch, "update")


def _merge_hourly_totals(df: DataFrame) -> DataFrame:
    """Sum known users per hour and country, taking the running totals from the row with the most views."""
    totals = (
        max_by(name, "views").alias(name)
        for name in ("views", "anonymous_views", "total_duration_ms")
    )
    return df.groupBy(*_HOUR_KEY).agg(
        *totals, F.sum("known_users").alias("known_users")
    )


@job
def stream_top_pages(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    inbox: str | None = None
) -> DataFrame:
    """Incrementally update each country's top pages by unique users as views arrive."""
    store = Store(spark, out_dir).start_from(data_dir, PAGES)
    process_available_data(
        store,
        top_pages_writer,
        EVENTS.only("id", "country", "page_id", "user_id"),
        data_dir,
        inbox,
    )
    return store.read(LIVE_TOP_PAGES)


@job
def stream_hourly_traffic(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    inbox: str | None = None
) -> DataFrame:
    """Incrementally update hourly traffic per country, correcting past hours for late-arriving views."""
    store = Store(spark, out_dir)
    views = EVENTS.only("id", "country", "user_id", "created_at", "duration_ms")
    process_available_data(store, hourly_traffic_writer, views, data_dir, inbox)
    return store.read(HOURLY_TRAFFIC).drop("view_date")
