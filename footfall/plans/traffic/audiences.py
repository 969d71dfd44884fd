"""Exact distinct user counts by page, rolling window, cohort and page pair."""

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    count,
    count_distinct,
    date_add,
    datediff,
    explode,
    expr,
    lag,
    lead,
    least,
    lit,
    posexplode,
    sequence,
    when,
)

from footfall.functions.times import week_start
from footfall.jobs import job
from footfall.operators.ranking import top_k
from footfall.operators.views import (
    with_country_and_date,
    count_visitors,
    build_country_date_spine,
    filter_signed_in,
)
from footfall.schemas import EVENTS, FLAT_VIEWS
from footfall.sources.scratch import materialize
from footfall.sources.tables import read_table

ROLLING_DAYS = (1, 7, 28)
_MASK_BITS = 64


def count_url_users(flat_views: DataFrame) -> DataFrame:
    """Count views and distinct signed-in users per URL. Null URLs form their own group."""
    return flat_views.groupBy("url").agg(
        count("*").alias("views"), count_distinct("user_id").alias("unique_users")
    )


def count_active_users(
    views: DataFrame, window_days: tuple[int, ...] = ROLLING_DAYS
) -> DataFrame:
    """Count active users in each trailing window, and new users, per country and date.

    On any date, a user is counted via their most recent active date, so each active date covers a span that
    ends at the user's next one. Users with the same date and span are aggregated before the spans are
    exploded into dates, which avoids multiplying user-level rows by the window length.
    """
    max_window_days = max(window_days)
    active_dates = (
        with_country_and_date(views)
        .select("country", "user_id", "view_date")
        .distinct()
    )
    user_window = Window.partitionBy("country", "user_id").orderBy("view_date")
    spans = active_dates.withColumns(
        {
            "span": least(
                datediff(lead("view_date").over(user_window), "view_date"),
                lit(max_window_days),
            ),
            "is_first": lag("view_date").over(user_window).isNull(),
        }
    )
    span_counts = materialize(
        spans.groupBy("country", "view_date", "span", "is_first").agg(
            count("user_id").alias("users")
        )
    )
    exploded = span_counts.withColumn("age", explode(sequence(lit(0), col("span") - 1)))
    conditions = {f"users_{days}d": col("age") < days for days in window_days}
    conditions["new_users"] = col("is_first") & (col("age") == 0)
    totals = exploded.groupBy(
        "country", date_add("view_date", "age").alias("view_date")
    ).agg(
        *(
            F.sum(when(condition, col("users"))).alias(name)
            for name, condition in conditions.items()
        )
    )
    return (
        build_country_date_spine(span_counts)
        .join(totals, ["country", "view_date"], "left")
        .fillna(0)
    )


def cohort_retention(views: DataFrame) -> DataFrame:
    """Group users into cohorts by their first active week, and compute each cohort's active users and retention by week."""
    user_weeks = (
        filter_signed_in(views)
        .select("user_id", week_start(col("created_at")).alias("week"))
        .distinct()
    )
    cohorts = user_weeks.withColumn(
        "cohort_week", F.min("week").over(Window.partitionBy("user_id"))
    )
    weeks_later = (datediff("week", "cohort_week") / 7).cast("int").alias("weeks_later")
    active_counts = cohorts.groupBy("cohort_week", weeks_later).agg(
        count("*").alias("active_users")
    )
    cohort_size = F.max("active_users").over(Window.partitionBy("cohort_week"))
    cohort_counts = active_counts.select(
        "cohort_week", "weeks_later", cohort_size.alias("cohort_users"), "active_users"
    )
    return cohort_counts.withColumn(
        "retention", col("active_users") / col("cohort_users")
    )


def compare_audiences(views: DataFrame, k: int) -> DataFrame:
    """Compute shared users and Jaccard similarity for each pair of the top ``k`` pages by signed-in users.

    Each user's pages are encoded as a bitmask of one or more 64-bit words, and the masks are aggregated into a
    ``k`` by ``k`` co-occurrence matrix. This avoids generating page pairs per user.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    views = filter_signed_in(views)
    top_pages = sorted(
        top_k(count_visitors(views, "page_id"), "known_users", "page_id", k).collect()
    )
    page_ids = [row.page_id for row in top_pages]
    page_id_array = lit(page_ids).cast("array<bigint>")
    user_count_array = lit([row.known_users for row in top_pages]).cast("array<bigint>")

    bit_index = (array_position(page_id_array, col("page_id")) - 1).cast("int")
    visits = views.filter(col("page_id").isin(page_ids)).select(
        "user_id", bit_index.alias("slot")
    )
    mask_words = (
        expr(
            f"bit_or(if(slot div {_MASK_BITS} = {word_index}, shiftleft(1L, slot % {_MASK_BITS}), 0))"
        )
        for word_index in range(math.ceil(k / _MASK_BITS))
    )
    mask_counts = (
        visits.groupBy("user_id")
        .agg(array(*mask_words).alias("mask"))
        .groupBy("mask")
        .count()
    )

    def get_bit_sql(index: int | str) -> str:
        return f"getbit(mask[int({index} div {_MASK_BITS})], {index} % {_MASK_BITS})"

    masks_by_page = mask_counts.withColumn(
        "a", explode(sequence(lit(0), lit(k - 1)))
    ).filter(f"{get_bit_sql('a')} = 1")
    shared_counts = array(*(expr(f"sum({get_bit_sql(b)} * count)") for b in range(k)))
    pair_counts = (
        masks_by_page.groupBy("a")
        .agg(shared_counts.alias("row"))
        .select("a", posexplode("row").alias("b", "shared"))
    )

    a, b = col("a"), col("b")
    return pair_counts.filter((a < b) & (b < len(page_ids))).select(
        page_id_array[a].alias("page_a"),
        page_id_array[b].alias("page_b"),
        user_count_array[a].alias("users_a"),
        user_count_array[b].alias("users_b"),
        col("shared").alias("shared_users"),
        (
            col("shared") / (user_count_array[a] + user_count_array[b] - col("shared"))
        ).alias("overlap"),
    )


@job
def unique_users_by_url(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count views and unique users for each URL in the flat table."""
    return count_url_users(read_table(spark, data_dir, FLAT_VIEWS))


@job
def visitors_by_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count visitors for each page in the fact table, with and without the anonymous visitor."""
    visitors = count_visitors(read_table(spark, data_dir, EVENTS), "page_id")
    return visitors.withColumnRenamed("unique_users", "visitors")


@job
def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily, 7-day and 28-day active users and new users per country."""
    return count_active_users(read_table(spark, data_dir, EVENTS))


@job
def weekly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each weekly user cohort that returns in later weeks."""
    return cohort_retention(read_table(spark, data_dir, EVENTS))


@job
def audience_overlap(spark: SparkSession, data_dir: str, *, k: int = 50) -> DataFrame:
    """Compute the pairwise user overlap between the most visited pages."""
    return compare_audiences(read_table(spark, data_dir, EVENTS), k)
