"""Row-level queries over page views and pages."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit

from footfall.functions.draws import sample_bernoulli
from footfall.functions.times import TimeLike
from footfall.functions.urls import url_hash
from footfall.jobs import job
from footfall.operators.ordered import OrderedGroups
from footfall.operators.skew import fits_broadcast, find_hot_keys, join_dimension
from footfall.operators.views import (
    filter_by_country,
    filter_by_period,
    get_page_ids_by_url,
    filter_pages_by_url_prefix,
    filter_signed_in,
    with_device_name,
    with_page_columns,
    with_url,
)
from footfall.plans.star.layout import read_views
from footfall.schemas import DEVICES, EVENTS, FLAT_VIEWS, INPUT_TABLES, PAGES
from footfall.site import BASKET_URL, ITEM_PREFIX, PAYMENT_URL, REPORT_END, REPORT_START
from footfall.sources.scratch import materialize
from footfall.sources.tables import read_table, read_tables


def enrich_views(views: DataFrame, pages: DataFrame, devices: DataFrame) -> DataFrame:
    """Return views of known pages with their URL and device name, sorted newest first and then by ID."""
    if fits_broadcast(pages) and fits_broadcast(devices):
        # Broadcast joins preserve this partitioning for the sort, so each view is joined once and no URL is shuffled.
        views = views.repartitionByRange(desc("created_at"), "id")
    views_with_url = with_page_columns(
        views, pages, "inner", url_text=col("url_text"), url_hash=col("url_hash")
    )
    enriched = with_device_name(views_with_url, devices).select(
        col("id").alias("event_id"),
        "user_id",
        "url_text",
        "url_hash",
        "country",
        "device_name",
        col("created_at").alias("event_time"),
        "duration_ms",
    )
    return enriched.orderBy(desc("event_time"), "event_id")


def filter_views(
    views: DataFrame,
    start: TimeLike,
    end: TimeLike,
    country: str | None = None,
    user_id: int | None = None,
) -> DataFrame:
    """Filter flat or fact table views by period and, optionally, by country and user."""
    views = filter_by_period(
        filter_by_country(views, country) if country else views, start, end
    )
    return views if user_id is None else views.filter(col("user_id") == user_id)


def find_page_by_url(pages: DataFrame, url: str) -> DataFrame:
    """Return the page whose ``url_hash`` matches the hash of ``url``, if any."""
    return pages.filter(col("url_hash") == url_hash(lit(url)))


def get_page_views(
    views: DataFrame, pages: DataFrame, url: str, start: TimeLike, end: TimeLike
) -> DataFrame:
    """Return one page's views in a period. URL hashes are unique, so the page ID is collected and used as a filter."""
    page_ids = [row.id for row in find_page_by_url(pages, url).select("id").collect()]
    return filter_by_period(views, start, end).filter(col("page_id").isin(page_ids))


def get_visitor_views(
    views: DataFrame,
    pages: DataFrame,
    url: str,
    day: date | str,
    start: TimeLike,
    end: TimeLike,
) -> DataFrame:
    """Return a period's views by users who visited ``url`` on ``day``, numbered chronologically per user."""
    day_views = filter_by_period(filter_signed_in(views), day, f"{day} 23:59:59")
    visitors = (
        day_views.filter(col("page_id").isin(get_page_ids_by_url(pages, url)[url]))
        .select("user_id")
        .distinct()
    )
    period_views = filter_by_period(filter_signed_in(views), start, end).select(
        "id", "user_id", "page_id", "created_at"
    )
    history = materialize(
        join_dimension(period_views, materialize(visitors), "user_id", "left_semi")
    )
    by_user = OrderedGroups.of(
        with_url(history, pages),
        "user_id",
        ["created_at", "id"],
        find_hot_keys(history, "user_id"),
    )
    numbered = by_user.with_running_sum(view_no=lit(1)).rows()
    return numbered.select("id", "user_id", "view_no", "created_at", "url")


def sample_by_user(views: DataFrame, share: float, seed: int = 0) -> DataFrame:
    """Return all views for a sampled ``share`` of users. Selection depends only on the user ID and the seed."""
    return filter_signed_in(views).filter(
        sample_bernoulli(col("user_id"), f"user sample {seed}", share)
    )


@job
def scan_table(
    spark: SparkSession, data_dir: str, *, table: str = EVENTS.name
) -> DataFrame:
    """Read all rows of an input table using its declared schema."""
    if table not in INPUT_TABLES:
        raise ValueError(f"table must be one of {', '.join(INPUT_TABLES)}")
    return read_table(spark, data_dir, INPUT_TABLES[table])


@job
def lookup_views(
    spark: SparkSession,
    data_dir: str,
    *,
    start: str = REPORT_START,
    end: str = REPORT_END,
    country: str | None = None,
    user_id: int | None = None,
    flat: bool = False,
) -> DataFrame:
    """List a period's views from the star schema or the flat table, optionally filtered by country or user."""
    if flat:
        return filter_views(
            read_table(spark, data_dir, FLAT_VIEWS), start, end, country, user_id
        )
    return filter_views(
        read_views(spark, data_dir), start, end, country, user_id
    ).select(*EVENTS.columns)


@job
def view_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every view with its URL and device name, newest first."""
    return enrich_views(*read_tables(spark, data_dir, EVENTS, PAGES, DEVICES))


@job
def page_history(
    spark: SparkSession,
    data_dir: str,
    *,
    url: str = BASKET_URL,
    start: str = REPORT_START,
    end: str = REPORT_END,
) -> DataFrame:
    """Look up a page by URL and list its views in a period."""
    views = read_views(spark, data_dir)
    pages = read_table(spark, data_dir, PAGES)
    return get_page_views(views, pages, url, start, end).select(*EVENTS.columns)


@job
def user_history(
    spark: SparkSession,
    data_dir: str,
    *,
    url: str = PAYMENT_URL,
    day: str = "2025-09-18",
    start: str = REPORT_START,
    end: str = REPORT_END,
) -> DataFrame:
    """List a period's views by users who visited a page (the payment page by default) on a given day."""
    return get_visitor_views(
        read_views(spark, data_dir),
        read_table(spark, data_dir, PAGES),
        url,
        day,
        start,
        end,
    )


@job
def find_pages_by_prefix(
    spark: SparkSession, data_dir: str, *, prefix: str = ITEM_PREFIX
) -> DataFrame:
    """List the registered pages whose URL starts with a given prefix."""
    return filter_pages_by_url_prefix(read_table(spark, data_dir, PAGES), prefix)


@job
def sample_users(
    spark: SparkSession, data_dir: str, *, share: float = 0.1, seed: int = 0
) -> DataFrame:
    """Sample users deterministically, keeping all their views so that sessions stay intact."""
    return sample_by_user(read_table(spark, data_dir, EVENTS), share, seed)
