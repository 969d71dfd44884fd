"""Approximate aggregates from mergeable sketches, whose size is bounded regardless of user or view count.

Distinct users are counted with theta sketches. These are exact below their nominal size. Above it, the
estimate depends only on the set of users, not on duplicates, row order or how partial sketches are merged.
"""

import math
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    element_at,
    explode,
    expr,
    flatten,
    inline,
    lit,
    percentile_approx,
    sequence,
    size,
    sort_array,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    theta_union_agg,
    transform,
    upper,
    zeroifnull,
    zip_with,
)

from footfall.jobs import job
from footfall.operators.costly import repartition_across_cores
from footfall.operators.ranking import top_k_per_group
from footfall.operators.views import (
    with_country_and_date,
    build_country_date_spine,
    filter_signed_in,
)
from footfall.schemas import EVENTS, FLAT_VIEWS, Table
from footfall.site import TOP_PAGES
from footfall.sources.store import Store
from footfall.sources.tables import read_table

# A sketch retains 2**13 hashes (at most 64 KiB), giving a standard error of 1.1%.
SKETCH_LG_NOM_ENTRIES = 13
# A percentile's rank error is at most the group's row count divided by this value.
PERCENTILE_ACCURACY = 4000
PERCENTILES = (50, 90, 99)
_RANGE_SALT_BUCKETS = 4

DAILY_USERS = Table(
    "daily_users", {"country": "string", "view_date": "date", "sketch": "binary"}
)


def _user_sketch() -> Column:
    return theta_sketch_agg("user_id", SKETCH_LG_NOM_ENTRIES)


def estimate_top_pages(views: DataFrame, k: int = TOP_PAGES) -> DataFrame:
    """Return each country's top ``k`` pages by estimated signed-in users, without shuffling (page, user) pairs."""
    estimates = (
        with_country_and_date(filter_signed_in(views))
        .groupBy("country", "page_id")
        .agg(theta_sketch_estimate(_user_sketch()).alias("estimated_users"))
    )
    top_pages = top_k_per_group(estimates, ["country"], "estimated_users", "page_id", k)
    return top_pages.select("country", "place", "page_id", "estimated_users")


def sketch_daily_users(views: DataFrame) -> DataFrame:
    """Build a theta sketch of signed-in users for each country and date."""
    return (
        with_country_and_date(views)
        .groupBy("country", "view_date")
        .agg(_user_sketch().alias("sketch"))
    )


def estimate_users_between(
    daily_sketches: DataFrame, first: date | str, last: date | str
) -> DataFrame:
    """Estimate distinct users per country from ``first`` to ``last`` inclusive, using only the daily sketches."""
    estimated_users = theta_sketch_estimate(
        theta_union_agg("sketch", SKETCH_LG_NOM_ENTRIES)
    )
    sketches_in_range = daily_sketches.filter(col("view_date").between(first, last))
    return sketches_in_range.groupBy("country").agg(
        estimated_users.alias("estimated_users")
    )


def estimate_users_in_all_ranges(daily_sketches: DataFrame) -> DataFrame:
    """Estimate distinct users per country for every date range by merging daily sketches incrementally.

    Each country's sketches are replicated across ``_RANGE_SALT_BUCKETS`` salt buckets, and each bucket handles a
    subset of the start dates. Ranges are built within a task, which outputs only their estimates.
    """
    days = build_country_date_spine(daily_sketches).join(
        daily_sketches, ["country", "view_date"], "left"
    )
    salted = days.withColumn(
        "lane", explode(sequence(lit(0), lit(_RANGE_SALT_BUCKETS - 1)))
    )
    # The data is small but expensive to process, so Spark must not coalesce these partitions.
    buckets = repartition_across_cores(salted, "country", "lane").groupBy(
        "country", "lane"
    )
    buckets = buckets.agg(
        sort_array(collect_list(struct("view_date", "sketch"))).alias("days")
    )
    start_indices = F.filter(
        sequence(lit(1), size("days")), lambda i: i % _RANGE_SALT_BUCKETS == col("lane")
    )
    return buckets.select(
        "country", inline(flatten(transform(start_indices, _estimate_ranges_from)))
    )


def _estimate_ranges_from(first: Column) -> Column:
    """Estimate distinct users for every range that starts at 1-based index ``first`` of the ``days`` array."""

    def merge_day(acc: Column, day: Column) -> Column:
        merged = theta_union(acc["sketch"], day["sketch"], SKETCH_LG_NOM_ENTRIES)
        sketch = coalesce(merged, acc["sketch"], day["sketch"])
        return struct(sketch.alias("sketch"), append_estimate(acc).alias("estimates"))

    def append_estimate(acc: Column) -> Column:
        return array_append(
            acc["estimates"], zeroifnull(theta_sketch_estimate(acc["sketch"]))
        )

    def build_range(day: Column, users: Column) -> Column:
        from_date = element_at("days", first)["view_date"]
        return struct(
            from_date.alias("from_date"),
            day["view_date"].alias("to_date"),
            users.alias("estimated_users"),
        )

    days = F.slice("days", first, size("days"))
    initial = expr(
        "named_struct('sketch', CAST(NULL AS binary), 'estimates', CAST(array() AS array<bigint>))"
    )
    # Each step appends the estimate from before its merge, so drop the first one, which covers an empty range.
    estimates = F.slice(
        aggregate(days, initial, merge_day, append_estimate), 2, size("days")
    )
    return zip_with(days, estimates, build_range)


def estimate_duration_percentiles(views: DataFrame) -> DataFrame:
    """Estimate median and tail durations per country and device ID, as observed values without interpolation."""
    values = percentile_approx(
        "duration_ms", [percent / 100 for percent in PERCENTILES], PERCENTILE_ACCURACY
    )
    return views.groupBy(upper("country").alias("country"), "device_id").agg(
        count("duration_ms").alias("timed_views"),
        *(
            values[index].alias(f"p{percent}_ms")
            for index, percent in enumerate(PERCENTILES)
        ),
    )


def find_frequent_urls(flat_views: DataFrame, share: float) -> DataFrame:
    """Return the URLs that account for at least ``share`` of the views with a non-null URL.

    A frequent-items pass yields a bounded candidate set with no false negatives. Only the candidates are
    counted individually; all other URLs fall into a single group that contributes to the total.
    """
    urls = flat_views.select("url").filter(col("url").isNotNull())
    frequent_items = urls.freqItems(["url"], 1 / math.ceil(1 / share + 1))
    candidates = frequent_items.select(
        explode("url_freqItems").alias("url")
    ).withColumn("candidate", col("url"))
    counts = (
        urls.join(broadcast(candidates), "url", "left").groupBy("candidate").count()
    )
    summary = counts.agg(
        collect_list(struct("candidate", "count")).alias("counts"),
        F.sum("count").alias("all_views"),
    )
    return (
        summary.select(inline("counts"), "all_views")
        .filter(
            col("candidate").isNotNull() & (col("count") / col("all_views") >= share)
        )
        .selectExpr("candidate AS url", "count AS estimated_views")
    )


@job
def approx_top_pages(
    spark: SparkSession, data_dir: str, *, k: int = TOP_PAGES
) -> DataFrame:
    """Report each country's top pages by estimated unique users."""
    return estimate_top_pages(read_table(spark, data_dir, EVENTS), k)


@job
def approx_range_unique_users(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Store daily user sketches per country and use them to estimate unique users for every date range."""
    store = Store(spark, out_dir)
    with store.update() as update:
        update.replace(
            DAILY_USERS, sketch_daily_users(read_table(spark, data_dir, EVENTS))
        )
    return estimate_users_in_all_ranges(store.read(DAILY_USERS))


@job
def approx_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of time on page by country and device."""
    return estimate_duration_percentiles(read_table(spark, data_dir, EVENTS))


@job
def approx_frequent_urls(
    spark: SparkSession, data_dir: str, *, share: float = 0.002
) -> DataFrame:
    """Find the URLs with a large share of the flat table's views, without counting every URL."""
    return find_frequent_urls(read_table(spark, data_dir, FLAT_VIEWS), share)
