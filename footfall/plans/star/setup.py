"""Create the flat and star stores from scratch and register their tables in the catalog. Reruns are idempotent.

Catalog entries track the store, so later commits are visible to subsequent SQL queries.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, lit

from footfall.functions.times import TimeLike
from footfall.jobs import job
from footfall.operators.ranking import top_k_per_group
from footfall.operators.views import (
    filter_by_country,
    filter_by_period,
    with_page_columns,
)
from footfall.plans.loading.batches import EVENT_LEDGER, append_loads, judge_event_loads
from footfall.plans.star.deletion import PURGED_BEFORE_KEY
from footfall.schemas import (
    DEVICES,
    EVENT_LOADS,
    EVENTS,
    FLAT_VIEWS,
    LOADED_EVENTS,
    PAGES,
    REJECTED_VIEWS,
)
from footfall.site import REPORT_COUNTRY, REPORT_END, REPORT_START, TOP_PAGES
from footfall.sources.store import Store
from footfall.sources.tables import read_table, read_tables

STAR_TABLES = (PAGES, DEVICES, EVENTS)


def populate_star(
    store: Store, database: str, pages: DataFrame, devices: DataFrame, views: DataFrame
) -> None:
    """Overwrite the star schema tables in one commit and register them in ``database``.

    Views of unknown pages are dropped. The previous fact table's load ledger, rejects and purge cutoff are cleared.
    """
    with store.update() as update:
        update.drop(EVENT_LEDGER, REJECTED_VIEWS)
        update.positions.pop(PURGED_BEFORE_KEY, None)
        update.replace(DEVICES, devices)
        update.replace(
            EVENTS, with_page_columns(views, update.replace(PAGES, pages), "left_semi")
        )
    store.publish(database, *STAR_TABLES)


def summarize_table(table_name: str, df: DataFrame) -> DataFrame:
    """Return a single row with the table's row count, id range and null count."""
    return df.agg(
        lit(table_name).alias("table_name"),
        count("*").alias("row_count"),
        F.min("id").alias("min_id"),
        F.max("id").alias("max_id"),
        sum(count("*") - count(column) for column in df.columns).alias("null_cells"),
    )


def rank_catalog_pages(
    spark: SparkSession,
    database: str,
    stage: str,
    country: str,
    start: TimeLike,
    end: TimeLike,
    k: int,
) -> DataFrame:
    """Return the current top ``k`` pages in ``database``, with their view counts and the fact table's row count."""
    views, pages = (
        spark.table(f"{database}.{table.name}") for table in (EVENTS, PAGES)
    )
    visits = (
        filter_by_period(filter_by_country(views, country), start, end)
        .groupBy("page_id", "user_id")
        .count()
    )
    counts = visits.groupBy("page_id").agg(
        count("*").alias("unique_users"), F.sum("count").alias("views")
    )
    top_pages = top_k_per_group(
        counts.withColumn("stage", lit(stage)), ["stage"], "unique_users", "page_id", k
    )
    top_pages_with_url = broadcast(top_pages).join(
        pages.selectExpr("id AS page_id", "url_text AS url"), "page_id"
    )
    fact_row_count = views.agg(count("*")).scalar().alias("stored_views")
    return top_pages_with_url.select(
        "stage", "place", "page_id", "url", "unique_users", "views", fact_row_count
    )


@job
def create_flat_store(
    spark: SparkSession,
    data_dir: str,
    *,
    database: str = "footfall_flat",
    out_dir: str | None = None,
) -> DataFrame:
    """Create and populate the flat store, register its table, and read it back through the catalog."""
    store = Store(spark, out_dir)
    with store.update() as update:
        update.replace(FLAT_VIEWS, read_table(spark, data_dir, FLAT_VIEWS))
    store.publish(database, FLAT_VIEWS)
    return spark.table(f"{database}.{FLAT_VIEWS.name}")


@job
def create_star_store(
    spark: SparkSession,
    data_dir: str,
    *,
    database: str = "footfall_star",
    out_dir: str | None = None,
) -> DataFrame:
    """Create and populate the star schema, register its tables in the catalog, and summarize each one."""
    populate_star(
        Store(spark, out_dir), database, *read_tables(spark, data_dir, *STAR_TABLES)
    )
    summaries = (
        summarize_table(table.name, spark.table(f"{database}.{table.name}"))
        for table in STAR_TABLES
    )
    return reduce(DataFrame.union, summaries)


@job
def load_and_query_star(
    spark: SparkSession,
    data_dir: str,
    *,
    database: str = "footfall_star",
    out_dir: str | None = None,
    country: str = REPORT_COUNTRY,
    start: str = REPORT_START,
    end: str = REPORT_END,
    k: int = TOP_PAGES,
) -> DataFrame:
    """Create the star schema, then rank pages through the catalog before and after appending pending loads."""
    store = Store(spark, out_dir)
    populate_star(store, database, *read_tables(spark, data_dir, *STAR_TABLES))
    ranking_before = rank_catalog_pages(
        spark, database, "before", country, start, end, k
    )
    append_loads(
        store,
        LOADED_EVENTS,
        judge_event_loads(read_table(spark, data_dir, EVENT_LOADS), store.read(PAGES)),
    )
    return ranking_before.union(
        rank_catalog_pages(spark, database, "after", country, start, end, k)
    )
