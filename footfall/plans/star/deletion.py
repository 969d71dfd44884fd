"""Delete from the star schema while preserving referential integrity between views and pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit, when

from footfall.functions.times import TimeLike, time_literal
from footfall.jobs import job
from footfall.operators.skew import join_dimension
from footfall.plans.loading.batches import last_used_id
from footfall.schemas import EVENTS, LOADED_EVENTS, PAGE_DELETES, PAGES, Table
from footfall.sources.store import Store
from footfall.sources.tables import read_table

DELETE_LOG = Table(
    "page_delete_log",
    {
        "request_id": "bigint",
        "pages_found": "bigint",
        "pages_blocked": "bigint",
        "outcome": "string",
        "pages_deleted": "bigint",
    },
)
LAST_PURGE = Table(
    "last_purge",
    {
        "page_id": "bigint",
        "views_deleted": "bigint",
        "views_kept": "bigint",
        "page_deleted": "boolean",
    },
)
# Key in ``positions`` for the latest purge cutoff, so that rerunning a migration does not restore purged views.
PURGED_BEFORE_KEY = f"{EVENTS.name}.purged_before"


def delete_pages(store: Store, requests: DataFrame) -> DataFrame:
    """Bulk-delete pages with ``ON DELETE RESTRICT`` semantics: reject a whole request if any of its pages has views.

    Each request is validated against the tables as they were before this call. Returns one row per request.
    """
    with store.update() as update:
        pages = update.read(PAGES)
        viewed_pages = (
            update.read(EVENTS)
            .select("page_id")
            .distinct()
            .withColumn("has_views", lit(True))
        )
        page_status = (
            pages.selectExpr("id AS page_id")
            .join(viewed_pages, "page_id", "left")
            .fillna(False)
        )
        requested_pages = requests.select("request_id", "page_id").distinct()
        counts = (
            join_dimension(requested_pages, page_status, "page_id")
            .groupBy("request_id")
            .agg(
                count("has_views").alias("pages_found"),
                count_if("has_views").alias("pages_blocked"),
            )
        )
        is_allowed = col("pages_blocked") == 0
        outcome_columns = {
            "outcome": when(is_allowed, "done").otherwise("refused"),
            "pages_deleted": when(is_allowed, col("pages_found")).otherwise(0),
        }
        outcomes = update.append(DELETE_LOG, counts.withColumns(outcome_columns))
        allowed_requests = join_dimension(
            requests,
            outcomes.filter(is_allowed).select("request_id"),
            "request_id",
            "left_semi",
        )
        update.replace(
            PAGES,
            pages.join(
                allowed_requests.selectExpr("page_id AS id").distinct(),
                "id",
                "left_anti",
            ),
        )
    return outcomes


def purge_before(store: Store, cutoff: TimeLike) -> DataFrame:
    """Delete the views before ``cutoff`` and any pages with no remaining views, in one commit.

    Returns one row per page that existed before the purge. For a clustered table, earlier date partitions are
    dropped and later ones are left untouched, so only the cutoff date's partition is rewritten.
    """
    cutoff = store.spark.range(1).select(time_literal(cutoff).cast("string")).first()[0]
    is_retained = col("created_at") >= time_literal(cutoff)
    cutoff_date = cutoff.partition(" ")[0]
    with store.update() as update:
        update.positions[PURGED_BEFORE_KEY] = max(
            cutoff, update.positions.get(PURGED_BEFORE_KEY, cutoff)
        )
        last_used_id(update, EVENTS)
        views = update.read(LOADED_EVENTS)
        pages = update.read(PAGES)
        counts = views.groupBy("page_id").agg(
            count_if(~is_retained).alias("views_deleted"),
            count_if(is_retained).alias("views_kept"),
        )
        purge_report = (
            pages.selectExpr("id AS page_id").join(counts, "page_id", "left").fillna(0)
        )
        purge_report = update.replace(
            LAST_PURGE, purge_report.withColumn("page_deleted", col("views_kept") == 0)
        )
        if update.is_clustered:
            affected_dates = [
                date for date in update.partitions(EVENTS) if date <= cutoff_date
            ]
            update.replace(
                LOADED_EVENTS,
                update.read(LOADED_EVENTS, [cutoff_date]).filter(is_retained),
                affected_dates,
            )
        else:
            update.replace(LOADED_EVENTS, views.filter(is_retained))
        update.replace(
            PAGES,
            pages.join(
                purge_report.filter("page_deleted").selectExpr("page_id AS id"),
                "id",
                "left_anti",
            ),
        )
    return purge_report


@job
def delete_pages_restrict(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Process page delete requests, rejecting any request that includes a page with views."""
    store = Store(spark, out_dir).start_from(data_dir, EVENTS, PAGES)
    return delete_pages(store, read_table(spark, data_dir, PAGE_DELETES))


@job
def purge_old_views(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    cutoff: str = "2025-09-15 00:00:00",
) -> DataFrame:
    """Delete the views before a cutoff, then the pages that no remaining view references."""
    return purge_before(
        Store(spark, out_dir).start_from(data_dir, EVENTS, PAGES), cutoff
    )
