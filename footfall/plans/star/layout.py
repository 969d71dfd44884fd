"""Cluster a store's fact table for reads by period, country, page and user.

The layout applies to the table itself, not to a copy. Once a store is clustered, every load, migration and repair
writes in that layout, so new rows are visible to the next read and partition pruning by date and country still works.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, upper

from footfall.jobs import job
from footfall.operators.views import total_duration
from footfall.plans.loading.resume import load_pending
from footfall.schemas import DEVICES, EVENT_LOADS, EVENTS, LOADED_EVENTS, PAGES
from footfall.sources.clustering import CLUSTERED_BY_KEY, CLUSTERED_VIEWS
from footfall.sources.files import qualify_path
from footfall.sources.store import Store, Update
from footfall.sources.tables import has_table, read_table, table_paths

_COPIED_IN_VERSION_KEY = f"{EVENTS.name}.copied_in_version"


def cluster_views(update: Update, views: DataFrame) -> DataFrame:
    """Overwrite the store's fact table with ``views`` in the clustered layout, and return the written table."""
    update.positions[CLUSTERED_BY_KEY] = ", ".join(CLUSTERED_VIEWS.partition_by)
    return update.replace(CLUSTERED_VIEWS, views)


def read_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the fact table in ``data_dir``. If it is clustered, include its partition columns to allow pruning."""
    snapshot = Store(spark, data_dir).snapshot()
    return (
        snapshot.read(CLUSTERED_VIEWS)
        if snapshot.is_clustered
        else read_table(spark, data_dir, EVENTS)
    )


def latest_view_time(spark: SparkSession, data_dir: str) -> datetime | None:
    """Return the latest view timestamp in ``data_dir``. For a clustered table, only the last date partition is read."""
    snapshot = Store(spark, data_dir).snapshot()
    if snapshot.is_clustered:
        views = snapshot.read(EVENTS, sorted(snapshot.partitions(EVENTS))[-1:])
    else:
        views = read_table(spark, data_dir, EVENTS)
    return views.agg(F.max("created_at")).first()[0]


def summarize_partitions(clustered_views: DataFrame) -> DataFrame:
    """Compute summary statistics for each country and date of the clustered table."""
    return clustered_views.groupBy(upper("country").alias("country"), "view_date").agg(
        count("*").alias("views"),
        count("load_id").alias("loaded_views"),
        count_distinct("page_id").alias("pages"),
        count_distinct("user_id").alias("known_users"),
        F.min("created_at").alias("first_at"),
        F.max("created_at").alias("last_at"),
        total_duration(),
    )


@job
def write_clustered_views(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Rewrite the fact table partitioned by date and country for fast reads, and summarize each partition.

    Pass a store as both ``data_dir`` and ``out_dir`` to cluster it in place. Any other ``out_dir`` becomes a
    separate star schema. A rerun refreshes it from ``data_dir``, but fails if another job has since written to it.
    """
    store = Store(spark, out_dir)
    with store.update() as update:
        if store.path != qualify_path(spark, data_dir):
            if (
                update.has(EVENTS)
                and update.positions.get(_COPIED_IN_VERSION_KEY) != update.version
            ):
                raise ValueError(
                    f"{store.path} has views of its own; to cluster them, give it as the data folder too"
                )
            update.positions[_COPIED_IN_VERSION_KEY] = update.version + 1
            dimensions = (
                table for table in (PAGES, DEVICES) if has_table(spark, data_dir, table)
            )
            update.folders |= {
                table.name: table_paths(spark, data_dir, table) for table in dimensions
            }
        clustered_views = cluster_views(
            update, read_table(spark, data_dir, LOADED_EVENTS)
        )
    return summarize_partitions(clustered_views).drop(
        "loaded_views", "total_duration_ms"
    )


@job
def maintain_clustered_views(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None, waves: int = 3
) -> DataFrame:
    """Append pending loads to a clustered fact table in ``waves`` batches, and summarize each partition.

    A batch only adds files to the date partitions it has views for. Loads that were already processed are skipped.
    """
    store = Store(spark, out_dir).start_from(data_dir, EVENTS, PAGES)
    with store.update() as update:
        if not update.is_clustered:
            cluster_views(update, update.read(LOADED_EVENTS))
    load_pending(store, read_table(spark, data_dir, EVENT_LOADS), waves)
    return summarize_partitions(store.read(CLUSTERED_VIEWS)).select(
        "view_date",
        "country",
        "views",
        "loaded_views",
        "pages",
        "known_users",
        "total_duration_ms",
    )
