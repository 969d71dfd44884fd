"""Sessionization of each user's views by inactivity gap. Anonymous views are excluded."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, floor, lit, when

from footfall.functions.times import to_epoch_seconds, add_seconds
from footfall.operators.ordered import OrderedGroups
from footfall.operators.skew import find_hot_keys
from footfall.operators.views import filter_signed_in, total_duration
from footfall.site import SESSION_GAP_SECONDS

SESSION_KEY = ("user_id", "session_no")
VIEW_ORDER = ("second", "id")


def find_hot_users(views: DataFrame) -> list[int]:
    """Return the ids of users with too many views to sort in a single task."""
    return find_hot_keys(filter_signed_in(views), "user_id")


def sessionize(
    views: DataFrame,
    *extra_cols: str,
    gap_seconds: int = SESSION_GAP_SECONDS,
    hot: list[int] | None = None
) -> OrderedGroups:
    """Assign each user's views to sessions, ordered by time and then id.

    Keeps ``user_id``, ``created_at``, ``id``, ``page_id`` and ``extra_cols``. Adds ``second`` (epoch seconds),
    ``view_no`` and ``session_no`` (1-based per user), ``opens`` and ``closes`` (flags for a session's first and
    last view) and ``next_page_id`` (null on the last view). Pass ``hot`` to reuse a ``find_hot_users`` result.
    """
    views = filter_signed_in(views).select(
        "user_id", "created_at", "id", "page_id", *extra_cols
    )
    views_with_epoch = views.withColumn("second", to_epoch_seconds(col("created_at")))
    second = col("second")
    next_page_id = when(col("next_second") - second <= gap_seconds, col("next_page_id"))
    return (
        OrderedGroups.of(
            views_with_epoch,
            "user_id",
            VIEW_ORDER,
            find_hot_users(views) if hot is None else hot,
        )
        .with_neighbours("second", "page_id")
        .with_columns(
            opens=coalesce(second - col("previous_second") > gap_seconds, lit(True)),
            closes=next_page_id.isNull(),
            next_page_id=next_page_id,
        )
        .with_running_sum(view_no=lit(1), session_no=col("opens").cast("bigint"))
    )


def build_page_transitions(views: DataFrame) -> DataFrame:
    """Return ``user_id``, page ``src`` and next page ``dst`` (null at session end) for each signed-in view."""
    return (
        sessionize(views)
        .rows()
        .selectExpr("user_id", "page_id AS src", "next_page_id AS dst")
    )


def moves(views: DataFrame) -> DataFrame:
    """Return the page transitions within a session, including self-loops."""
    return build_page_transitions(views).filter(col("dst").isNotNull())


def build_activity_spans(
    views: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Pre-aggregate views into partial sessions, one per user and tumbling window of ``gap_seconds``.

    No gap within a window is long enough to end a session. The number of spans per user is bounded
    by the time range, regardless of their view count.
    """
    time_bucket = floor(to_epoch_seconds(col("created_at")) / gap_seconds).alias("slot")
    spans = filter_signed_in(views).groupBy("user_id", time_bucket)
    return spans.agg(
        F.min("created_at").alias("started_at"),
        F.max("created_at").alias("ended_at"),
        count("*").alias("views"),
        total_duration(),
    ).drop("slot")


def merge_spans(spans: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Merge activity spans or previously computed sessions, which may overlap, into complete sessions."""
    user_window = Window.partitionBy("user_id").orderBy("started_at")
    active_until = F.max("ended_at").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = spans.withColumn(
        "opens", col("started_at") > add_seconds(active_until, gap_seconds)
    )
    numbered = flagged.withColumn("session_no", count_if("opens").over(user_window))
    return (
        numbered.groupBy(*SESSION_KEY)
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("views").alias("views"),
            F.sum("total_duration_ms").alias("total_duration_ms"),
        )
        .drop("session_no")
    )
