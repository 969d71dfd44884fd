"""Page rankings by unique users.

The flat table and the star schema intentionally count users differently: the flat ranking ignores
anonymous views, while the star ranking counts all of a page's anonymous views as one additional user.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    collate,
    collect_list,
    count_distinct,
    count_if,
    inline,
    struct,
    when,
)

from footfall.functions.times import TimeLike, time_literal
from footfall.jobs import job
from footfall.operators.ranking import top_k, top_k_per_group
from footfall.operators.skew import join_dimension
from footfall.operators.views import (
    with_country_and_date,
    count_visitors,
    filter_by_country,
    filter_by_period,
    with_url_for_aggregates,
)
from footfall.plans.star.layout import latest_view_time, read_views
from footfall.schemas import EVENTS, FLAT_VIEWS, PAGES
from footfall.site import REPORT_COUNTRY, REPORT_END, REPORT_START, TOP_PAGES
from footfall.sources.scratch import materialize
from footfall.sources.tables import read_table, read_tables


def rank_urls(
    flat_views: DataFrame,
    country: str,
    start: TimeLike,
    end: TimeLike,
    k: int = TOP_PAGES,
    collation: str | None = None,
) -> DataFrame:
    """Return the flat table's top ``k`` URLs by distinct signed-in users, in descending order.

    URLs that compare equal under ``collation`` are grouped and represented by the variant that sorts first.
    """
    views = filter_by_period(filter_by_country(flat_views, country), start, end)
    unique_users = count_distinct("user_id").alias("unique_users")
    if collation:
        user_counts = views.groupBy(collate("url", collation)).agg(
            F.min("url").alias("url"), unique_users
        )
    else:
        user_counts = views.groupBy("url").agg(unique_users)
    return top_k(user_counts.select("url", "unique_users"), "unique_users", "url", k)


def rank_pages(
    views: DataFrame,
    pages: DataFrame,
    country: str,
    start: TimeLike,
    end: TimeLike,
    k: int = TOP_PAGES,
    count_anonymous: bool = True,
) -> DataFrame:
    """Return the star schema's top ``k`` pages by unique users, in descending order.

    Ranking works on page IDs, and only the top ``k`` rows are joined to the page dimension for their URLs.
    """
    user_counts = count_visitors(
        filter_by_period(filter_by_country(views, country), start, end), "page_id"
    )
    if not count_anonymous:
        user_counts = user_counts.withColumn("unique_users", col("known_users"))
    top_pages = broadcast(top_k(user_counts, "unique_users", "page_id", k))
    top_pages_with_url = top_pages.join(
        pages.selectExpr("id AS page_id", "url_text AS url"), "page_id"
    )
    return top_k(
        top_pages_with_url.select("page_id", "url", "unique_users"),
        "unique_users",
        "page_id",
        k,
    )


def rank_pages_per_group(
    user_counts: DataFrame, pages: DataFrame, group_cols: list[str], k: int = TOP_PAGES
) -> DataFrame:
    """Return each group's top ``k`` pages by ``unique_users``, with their ranks and URLs."""
    top_pages = top_k_per_group(user_counts, group_cols, "unique_users", "page_id", k)
    return with_url_for_aggregates(top_pages, pages).select(
        *group_cols, "place", "page_id", "url", "unique_users"
    )


def rank_pages_daily(
    views: DataFrame, pages: DataFrame, k: int = TOP_PAGES
) -> DataFrame:
    """Return the top ``k`` pages for each country and date."""
    group_cols = ["country", "view_date"]
    return rank_pages_per_group(
        count_visitors(with_country_and_date(views), *group_cols, "page_id"),
        pages,
        group_cols,
        k,
    )


def rank_pages_against_previous(
    views: DataFrame,
    pages: DataFrame,
    period_end: datetime,
    days: int,
    k: int = TOP_PAGES,
) -> DataFrame:
    """Return each country's top ``k`` pages for the ``days`` up to ``period_end``, with previous users and rank.

    A page's rank in the previous period is the number of pages ranked at or above it, so the long tail of
    pages is counted but never sorted.
    """
    user_counts = materialize(
        _count_users_in_last_two_periods(views, period_end, timedelta(days=days))
    )
    top_pages = top_k_per_group(
        user_counts.filter(col("unique_users") > 0),
        ["country"],
        "unique_users",
        "page_id",
        k,
    )
    ranking_cols = ["place", "page_id", "unique_users", "previous_users"]
    top_by_country = materialize(
        top_pages.groupBy("country").agg(
            collect_list(struct(*ranking_cols)).alias("podium")
        )
    )

    def previous_sort_key():
        return struct((-col("previous_users")).alias("fewer_users"), "page_id")

    page_pairs = join_dimension(user_counts, top_by_country, "country", "inner").select(
        "country", previous_sort_key().alias("rival"), inline("podium")
    )
    previous_rank = when(
        col("previous_users") > 0, count_if(col("rival") <= previous_sort_key())
    )
    ranked = page_pairs.groupBy("country", *ranking_cols).agg(
        previous_rank.alias("previous_place")
    )
    return with_url_for_aggregates(ranked, pages).select(
        "country",
        "place",
        "page_id",
        "url",
        "unique_users",
        "previous_users",
        "previous_place",
    )


def _count_users_in_last_two_periods(
    views: DataFrame, period_end: datetime, period: timedelta
) -> DataFrame:
    previous_start = period_end - 2 * period + timedelta(microseconds=1)
    is_current = col("created_at") > time_literal(period_end - period)
    user_activity = (
        with_country_and_date(filter_by_period(views, previous_start, period_end))
        .groupBy("country", "page_id", "user_id")
        .agg(
            bool_or(is_current).alias("in_current"),
            bool_or(~is_current).alias("in_previous"),
        )
    )
    return user_activity.groupBy("country", "page_id").agg(
        count_if("in_current").alias("unique_users"),
        count_if("in_previous").alias("previous_users"),
    )


@job
def top_pages_flat(
    spark: SparkSession,
    data_dir: str,
    *,
    country: str = REPORT_COUNTRY,
    start: str = "2025-09-14 00:00:00",
    end: str = "2025-09-16 23:59:59",
    k: int = TOP_PAGES,
    collation: str | None = None,
) -> DataFrame:
    """Report the top URLs by unique users for a country and period, using the flat table.

    Set ``collation`` to UNICODE_CI_AI for case- and accent-insensitive grouping, as in many SQL databases.
    """
    return rank_urls(
        read_table(spark, data_dir, FLAT_VIEWS), country, start, end, k, collation
    )


@job
def top_pages_star(
    spark: SparkSession,
    data_dir: str,
    *,
    country: str = REPORT_COUNTRY,
    start: str = REPORT_START,
    end: str = REPORT_END,
    k: int = TOP_PAGES,
    count_anonymous: bool = True,
) -> DataFrame:
    """Report the top pages by unique users for a country and period, using the star schema."""
    views = read_views(spark, data_dir)
    pages = read_table(spark, data_dir, PAGES)
    return rank_pages(views, pages, country, start, end, k, count_anonymous)


@job
def top_pages_by_country_day(
    spark: SparkSession, data_dir: str, *, k: int = TOP_PAGES
) -> DataFrame:
    """Report the top pages for every country and day."""
    return rank_pages_daily(*read_tables(spark, data_dir, EVENTS, PAGES), k)


@job
def top_pages_trailing_days(
    spark: SparkSession, data_dir: str, *, days: int = 10, k: int = TOP_PAGES
) -> DataFrame:
    """Report each country's top pages over the trailing days, with their users and rank in the previous period."""
    views = read_views(spark, data_dir)
    pages = read_table(spark, data_dir, PAGES)
    return rank_pages_against_previous(
        views, pages, latest_view_time(spark, data_dir) or datetime.max, days, k
    )
