"""Traffic breakdowns by country, device, day, hour, section and page."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    greatest,
    grouping_id,
    hour,
    lit,
    median,
    sequence,
    try_divide,
    when,
)

from footfall.functions.times import at_hour, week_start
from footfall.functions.urls import url_section
from footfall.jobs import job
from footfall.operators.ordered import OrderedGroups
from footfall.operators.ranking import with_group_share
from footfall.operators.skew import find_hot_keys
from footfall.operators.views import (
    with_country_and_date,
    build_country_date_spine,
    with_device_name,
    with_page_columns,
)
from footfall.schemas import DEVICES, EVENTS, PAGES
from footfall.sources.scratch import materialize
from footfall.sources.tables import read_table, read_tables

# Scales the median absolute deviation (MAD) to the standard deviation for normally distributed data.
MAD_TO_SIGMA = 1.4826
ANOMALY_SCORE_THRESHOLD = 3.5


def cube_traffic(views: DataFrame, devices: DataFrame) -> DataFrame:
    """Compute views, exact distinct users and mean duration over a cube of country, device and date.

    ``rolled_up`` is the grouping ID bitmask: 4, 2 and 1 mark a rolled-up country, device and date. The cube
    expands each input row into eight grouping sets, so views are pre-aggregated per user at the finest grain.
    """
    user_totals = (
        with_country_and_date(views)
        .withColumn("duration_ms", col("duration_ms").cast("double"))
        .groupBy("country", "device_id", "view_date", "user_id")
        .agg(
            count("*").alias("views"),
            count("duration_ms").alias("timed"),
            F.sum("duration_ms").alias("ms"),
        )
    )
    dimensions = ["country", "device_name", "view_date"]
    measures = {
        "views": F.sum("views"),
        "known_users": count_distinct("user_id"),
        "avg_duration_ms": try_divide(F.sum("ms"), F.sum("timed")),
    }
    cube_df = (
        with_device_name(user_totals, devices)
        .cube(*dimensions)
        .agg(
            grouping_id().alias("rolled_up"),
            *(value.alias(name) for name, value in measures.items()),
        )
    )
    return cube_df.select(col("rolled_up").cast("int"), *dimensions, *measures)


def summarize_weekly_sections(views: DataFrame, pages: DataFrame) -> DataFrame:
    """Count views, pages and users per site section and week, and add each section's share of weekly views."""
    section_views = with_page_columns(
        views, pages, "inner", section=url_section(col("url_text"))
    )
    weekly = section_views.groupBy(
        "section", week_start(col("created_at")).alias("week_start")
    ).agg(
        count("*").alias("views"),
        count_distinct("page_id").alias("pages"),
        count_distinct("user_id").alias("known_users"),
    )
    return with_group_share(weekly, "week_start", "views", "view_share")


def duration_statistics(views: DataFrame) -> DataFrame:
    """Compute the mean, exact nearest-rank median and 95th percentile, and maximum view duration per page.

    Percentiles come from a histogram's cumulative counts, so no task has to hold all of a page's durations.
    """
    histogram = views.groupBy("page_id", "duration_ms").agg(
        count("*").alias("views"), count("duration_ms").alias("timed")
    )
    by_page = (
        OrderedGroups.of(
            histogram, "page_id", ["duration_ms"], find_hot_keys(views, "page_id")
        )
        .with_running_sum(timed_so_far=col("timed"))
        .with_group_sum(timed_views=col("timed"))
    )
    duration = col("duration_ms")

    def percentile(percent: int) -> Column:
        reaches_percentile = col("timed_so_far") * 100 >= col("timed_views") * percent
        return F.min(when(reaches_percentile, duration)).alias(f"p{percent}_ms")

    return by_page.apply(
        lambda bins: bins.groupBy("page_id").agg(
            F.sum("views").alias("views"),
            F.sum("timed").alias("timed_views"),
            try_divide(
                F.sum(duration.cast("double") * col("timed")), F.sum("timed")
            ).alias("avg_ms"),
            percentile(50),
            percentile(95),
            F.max(duration).alias("max_ms"),
        )
    )


def count_hourly_views(views: DataFrame) -> DataFrame:
    """Count ``views`` per upper-cased ``country``, ``view_date`` and ``hour``. Hours with no views are omitted."""
    by_hour = with_country_and_date(views).groupBy(
        "country", "view_date", hour("created_at").alias("hour")
    )
    return by_hour.agg(count("*").alias("views"))


def fill_missing_hours(hourly_counts: DataFrame) -> DataFrame:
    """Zero-fill the output of ``count_hourly_views`` so that it covers every country, date and hour."""
    spine = build_country_date_spine(hourly_counts).withColumn(
        "hour", explode(sequence(lit(0), lit(23)))
    )
    return spine.join(hourly_counts, ["country", "view_date", "hour"], "left").fillna(
        0, "views"
    )


def score_hourly_anomalies(
    views: DataFrame, threshold: float = ANOMALY_SCORE_THRESHOLD
) -> DataFrame:
    """Compute a robust z-score for each country's hourly views against the same hour on all days.

    Using medians keeps spikes and outages from distorting the baseline. Each window partition holds one row
    per date.
    """
    hourly_counts = fill_missing_hours(materialize(count_hourly_views(views)))
    hour_window = Window.partitionBy("country", "hour")
    deviation = col("views") - col("typical")
    scored = (
        hourly_counts.withColumn("typical", median("views").over(hour_window))
        .withColumn("spread", median(F.abs(deviation)).over(hour_window))
        .withColumn(
            "score", deviation / greatest(lit(1.0), MAD_TO_SIGMA * col("spread"))
        )
    )
    return scored.select(
        "country",
        at_hour(col("view_date"), col("hour")).alias("hour_start"),
        "views",
        "typical",
        "spread",
        "score",
        (F.abs("score") > threshold).alias("is_anomaly"),
    )


@job
def traffic_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report views, users and mean duration by country, device and day, with all subtotals."""
    return cube_traffic(*read_tables(spark, data_dir, EVENTS, DEVICES))


@job
def section_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report weekly views and users per site section."""
    return summarize_weekly_sections(*read_tables(spark, data_dir, EVENTS, PAGES))


@job
def page_duration_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report exact view duration statistics per page."""
    return duration_statistics(read_table(spark, data_dir, EVENTS))


@job
def traffic_anomalies(
    spark: SparkSession, data_dir: str, *, threshold: float = ANOMALY_SCORE_THRESHOLD
) -> DataFrame:
    """Detect spikes and outages by scoring each country's hourly traffic against its hour-of-day baseline."""
    return score_hourly_anomalies(read_table(spark, data_dir, EVENTS), threshold)
