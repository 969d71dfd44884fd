"""Insert into the page dimension. Ids and URL hashes stay unique, and existing rows are never updated."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from footfall.functions.times import TimeLike, resolve_load_time
from footfall.functions.urls import url_hash
from footfall.jobs import job
from footfall.operators.constraints import violates_any
from footfall.operators.ranking import get_max_id, number_rows
from footfall.operators.skew import join_dimension
from footfall.operators.unique_inserts import select_insertable_rows
from footfall.rules import PAGE_OFFER_RULES
from footfall.schemas import FLAT_VIEWS, PAGE_OFFERS, PAGES
from footfall.site import BACKFILL_TIME
from footfall.sources.store import Store, Update
from footfall.sources.tables import read_table


def register_urls(
    update: Update, flat_views: DataFrame, as_of: TimeLike | None = None
) -> DataFrame:
    """Insert a page for each ``url`` whose hash is not in the dimension yet, and return the new pages.

    New pages get consecutive ids in URL order and share one load timestamp: ``as_of``, or the current second.
    """
    existing = update.read(PAGES)
    urls = flat_views.selectExpr("url AS url_text").dropna().distinct()
    new_urls = urls.withColumn("url_hash", url_hash(col("url_text"))).join(
        existing, "url_hash", "left_anti"
    )
    new_pages = number_rows(new_urls, ["url_text"], "id", after=get_max_id(existing))
    return update.append(
        PAGES, new_pages.withColumn("created_at", resolve_load_time(as_of))
    )


def insert_page_offers(
    store: Store, candidates: DataFrame, as_of: TimeLike | None = None
) -> DataFrame:
    """Insert pages as if one by one in ``row_id`` order, skipping key conflicts, and return each row's ``outcome``."""
    is_invalid = violates_any(PAGE_OFFER_RULES)
    valid_candidates = candidates.filter(~is_invalid).withColumn(
        "url_hash", url_hash(col("url_text"))
    )
    with store.update() as update:
        existing = update.read(PAGES).selectExpr("id AS page_id", "url_hash")
        inserted = select_insertable_rows(
            valid_candidates, existing, ["page_id", "url_hash"], "row_id"
        )
        update.append(
            PAGES,
            inserted.withColumns(
                {"id": col("page_id"), "created_at": resolve_load_time(as_of)}
            ),
        )

    # An existing page's id conflicts with any candidate; a newly inserted id only conflicts with later rows.
    used_ids = existing.selectExpr("page_id", "true AS is_stored").unionByName(
        inserted.selectExpr("page_id", "row_id AS held_from"), allowMissingColumns=True
    )
    outcome = (
        when(is_invalid, "invalid")
        .when(col("is_stored") | (col("held_from") < col("row_id")), "id_taken")
        .when(col("held_from") == col("row_id"), "inserted")
        .otherwise("url_taken")
    )
    return join_dimension(candidates, used_ids, "page_id").select(
        "row_id", "page_id", outcome.alias("outcome")
    )


@job
def merge_new_pages(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    as_of: str | None = None
) -> DataFrame:
    """Add the flat table's new URLs to the page dimension, and return all pages.

    New pages are timestamped with ``as_of``, which defaults to the current second.
    """
    with Store(spark, out_dir).start_from(data_dir, PAGES).update() as update:
        existing = update.read(PAGES)
        inserted = register_urls(update, read_table(spark, data_dir, FLAT_VIEWS), as_of)
    return existing.withColumn("is_new", lit(False)).union(
        inserted.withColumn("is_new", lit(True))
    )


@job
def backfill_pages(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Merge new pages using the site's fixed backfill timestamp, so that dimension rebuilds are deterministic."""
    return merge_new_pages(spark, data_dir, out_dir=out_dir, as_of=BACKFILL_TIME)


@job
def insert_ignore_pages(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Bulk-insert candidate pages, skipping any whose id or URL already exists, and report each row's outcome."""
    store = Store(spark, out_dir).start_from(data_dir, PAGES)
    return insert_page_offers(store, read_table(spark, data_dir, PAGE_OFFERS))
