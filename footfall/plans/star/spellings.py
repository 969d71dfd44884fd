"""Deduplicate pages that share the same normalized URL."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct

from footfall.functions.urls import plain_url
from footfall.jobs import job
from footfall.operators.skew import join_dimension
from footfall.schemas import EVENTS, LOADED_EVENTS, PAGES
from footfall.sources.scratch import materialize, materialize_with_aggregates
from footfall.sources.store import Store


def find_duplicate_pages(pages: DataFrame) -> DataFrame:
    """Map each duplicate ``page_id`` to ``kept_page_id``, the lowest id with the same normalized URL."""
    normalized = pages.select(
        col("id").alias("page_id"), plain_url(col("url_text")).alias("plain_url")
    )
    url_groups = normalized.groupBy("plain_url").agg(
        F.min("page_id").alias("kept_page_id"), count("*").alias("pages")
    )
    duplicates = join_dimension(
        normalized, materialize(url_groups.filter("pages > 1")), "plain_url", "inner"
    )
    return duplicates.filter("page_id <> kept_page_id").select(
        "page_id", "kept_page_id"
    )


def merge_respellings(store: Store) -> DataFrame:
    """Remap views from duplicate pages to the canonical page and delete the duplicates, in one commit.

    Returns one row per original page, with its view count before the merge and its view and user counts as
    read back afterwards.
    """
    with store.update() as update:
        views = update.read(LOADED_EVENTS)
        pages = update.read(PAGES)
        id_mapping, duplicate_count = materialize_with_aggregates(
            find_duplicate_pages(pages), count("*")
        )
        if duplicate_count:
            remapped_views = join_dimension(views, id_mapping, "page_id").withColumn(
                "page_id", coalesce("kept_page_id", "page_id")
            )
            update.replace(LOADED_EVENTS, remapped_views)
            update.replace(
                PAGES,
                pages.join(id_mapping.selectExpr("page_id AS id"), "id", "left_anti"),
            )
    counts_before = views.groupBy("page_id").agg(count("*").alias("views_before"))
    counts_after = update.read(EVENTS).groupBy("page_id")
    counts_after = counts_after.agg(
        count("*").alias("views_after"),
        count_distinct("user_id").alias("known_users_after"),
    )
    merge_report = pages.selectExpr("id AS page_id").join(id_mapping, "page_id", "left")
    merge_report = merge_report.withColumn(
        "kept_page_id", coalesce("kept_page_id", "page_id")
    )
    return (
        merge_report.join(counts_before, "page_id", "left")
        .join(counts_after, "page_id", "left")
        .fillna(0)
    )


@job
def merge_duplicate_pages(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Merge pages whose URLs differ only in case, fragment, query string or suffix, preserving all their views."""
    return merge_respellings(Store(spark, out_dir).start_from(data_dir, EVENTS, PAGES))
