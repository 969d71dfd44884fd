"""Session reports. One session can hold all of a user's views, so sessions are aggregated, never collected."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    stack,
    struct,
    try_divide,
    upper,
    when,
)

from footfall.functions.times import to_epoch_seconds, from_epoch_seconds
from footfall.jobs import job
from footfall.operators.ordered import OrderedGroups
from footfall.operators.sessions import (
    SESSION_KEY,
    build_activity_spans,
    find_hot_users,
    merge_spans,
    sessionize,
)
from footfall.operators.views import (
    with_url_for_aggregates,
    total_duration,
    with_page_columns,
)
from footfall.schemas import EVENTS, PAGES
from footfall.site import BASKET_URL, ITEM_PREFIX, PAYMENT_URL, SESSION_GAP_SECONDS
from footfall.sources.tables import read_table, read_tables

_SECONDS_PER_HOUR = 3600


def _value_at_flagged_view(flag_col: str, value: Column) -> Column:
    return F.max(when(col(flag_col), value))


def summarize_sessions(
    views: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Return one row per session with start and end times, entry and exit pages, view and page counts, and duration."""
    return sessionize(views, "duration_ms", gap_seconds=gap_seconds).apply(
        lambda df: df.groupBy(*SESSION_KEY).agg(
            F.min("created_at").alias("started_at"),
            F.max("created_at").alias("ended_at"),
            _value_at_flagged_view("opens", col("page_id")).alias("entry_page_id"),
            _value_at_flagged_view("closes", col("page_id")).alias("exit_page_id"),
            count("*").alias("views"),
            count_distinct("page_id").alias("pages"),
            total_duration(),
        )
    )


def count_entries_and_exits(views: DataFrame, pages: DataFrame) -> DataFrame:
    """Count sessions, entries, exits and bounces (single-view sessions) per page."""
    conditions = {"entries": "opens", "exits": "closes", "bounces": "opens AND closes"}
    session_pages = sessionize(views).apply(
        lambda df: df.groupBy(*SESSION_KEY, "page_id").agg(
            *(
                count_if(expr(condition)).alias(name)
                for name, condition in conditions.items()
            )
        )
    )
    counts = session_pages.groupBy("page_id").agg(
        count("*").alias("sessions"), *(F.sum(name).alias(name) for name in conditions)
    )
    return with_url_for_aggregates(counts, pages).select(
        "page_id",
        "url",
        "sessions",
        *conditions,
        try_divide("bounces", "entries").alias("bounce_rate")
    )


def _sessionize_with_funnel_flags(
    views: DataFrame, pages: DataFrame, *extra_cols: str
) -> OrderedGroups:
    """Sessionize views and flag those of item, basket and payment pages."""
    url = col("url_text")
    stage_flags = {
        "is_item": url.startswith(ITEM_PREFIX),
        "is_basket": url == BASKET_URL,
        "is_pay": url == PAYMENT_URL,
    }
    return sessionize(
        with_page_columns(views, pages, **stage_flags),
        *extra_cols,
        *stage_flags,
        hot=find_hot_users(views)
    )


def count_funnel(views: DataFrame, pages: DataFrame) -> DataFrame:
    """Count the sessions that reach an item, then the basket, then payment, by the country of their first view."""
    sessionized = _sessionize_with_funnel_flags(
        views, pages, "country"
    ).with_running_max(last_session_with_item=when(col("is_item"), col("session_no")))
    position = col("view_no")
    follows_item = col("last_session_with_item") == col("session_no")
    sessions = sessionized.apply(
        lambda df: df.groupBy(*SESSION_KEY).agg(
            _value_at_flagged_view("opens", upper("country")).alias("country"),
            bool_or("is_item").alias("has_item"),
            F.min(when(col("is_basket") & follows_item, position)).alias(
                "first_basket"
            ),
            _value_at_flagged_view("is_pay", position).alias("last_pay"),
        )
    )
    return sessions.groupBy("country").agg(
        count("*").alias("sessions"),
        count_if("has_item").alias("reached_item"),
        count("first_basket").alias("reached_basket"),
        count_if(col("last_pay") > col("first_basket")).alias("reached_pay"),
    )


def attribute_payments(views: DataFrame, pages: DataFrame) -> DataFrame:
    """Count payment views and paying users by the last item viewed earlier in the session (null if none)."""
    item_view = when(col("is_item"), struct("view_no", "session_no", "page_id"))
    payments = (
        _sessionize_with_funnel_flags(views, pages)
        .with_running_max(last_item=item_view)
        .rows()
        .filter("is_pay")
    )
    attributed_page_id = when(
        col("last_item.session_no") == col("session_no"), col("last_item.page_id")
    )
    counts = payments.groupBy(attributed_page_id.alias("page_id")).agg(
        count("*").alias("payments"), count_distinct("user_id").alias("paying_users")
    )
    return with_url_for_aggregates(counts, pages).select(
        "page_id", "url", "payments", "paying_users"
    )


def count_concurrent_sessions(views: DataFrame) -> DataFrame:
    """Count the active sessions in each hour and the peak number active in the same second.

    A session is active from its first view to its last. Starts and ends are pre-aggregated per second, so
    each hour's running sum covers at most 3,601 rows, regardless of traffic.
    """
    start, end = (to_epoch_seconds(col(name)) for name in ("started_at", "ended_at"))
    hour = col("hour")
    hours = explode(
        sequence(
            start - pmod(start, lit(_SECONDS_PER_HOUR)), end, lit(_SECONDS_PER_HOUR)
        )
    )
    boundary_events = stack(
        lit(2),
        greatest(start, hour),
        lit(1),
        least(end + 1, hour + _SECONDS_PER_HOUR),
        lit(-1),
    )
    deltas_per_second = (
        merge_spans(build_activity_spans(views))
        .withColumn("hour", hours)
        .select("hour", boundary_events.alias("second", "step"))
        .groupBy("hour", "second")
        .agg(F.sum("step").alias("change"), count_if(col("step") > 0).alias("opened"))
    )
    running_counts = deltas_per_second.withColumn(
        "open", F.sum("change").over(Window.partitionBy("hour").orderBy("second"))
    )
    return running_counts.groupBy(from_epoch_seconds(hour).alias("hour_start")).agg(
        F.sum("opened").alias("sessions"), F.max("open").alias("peak_sessions")
    )


@job
def user_sessions(
    spark: SparkSession, data_dir: str, *, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Sessionize each user's views and summarize every session."""
    return summarize_sessions(read_table(spark, data_dir, EVENTS), gap_seconds)


@job
def landing_and_exit_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often sessions start, end and bounce on each page."""
    return count_entries_and_exits(*read_tables(spark, data_dir, EVENTS, PAGES))


@job
def purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sessions per country that progress from an item to the basket to payment."""
    return count_funnel(*read_tables(spark, data_dir, EVENTS, PAGES))


@job
def payment_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each payment view to the last item viewed before it in the session (last-touch attribution)."""
    return attribute_payments(*read_tables(spark, data_dir, EVENTS, PAGES))


@job
def peak_concurrent_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report peak concurrent sessions per hour, as a measure of site load."""
    return count_concurrent_sessions(read_table(spark, data_dir, EVENTS))
