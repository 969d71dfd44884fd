"""Common filters, joins and aggregations for page views."""

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    explode,
    lit,
    octet_length,
    upper,
)

from footfall.functions.times import (
    STANDARD_TEXT_LENGTH,
    TimeLike,
    to_epoch_seconds,
    format_time,
    parse_time,
    time_literal,
)
from footfall.operators.skew import join_dimension
from footfall.sources.clustering import country_key


def filter_by_country(views: DataFrame, country: str) -> DataFrame:
    """Return the views whose country code matches ``country``, ignoring case.

    The few case variants are enumerated because Parquet can skip row groups on ``IN`` but not on ``upper()``.
    """
    case_variants = {
        "".join(letters)
        for letters in product(*((c.upper(), c.lower()) for c in country))
    }
    views = views.filter(col("country").isin(sorted(case_variants)))
    if "country_key" in views.columns:
        views = views.filter(col("country_key") == country_key(lit(country)))
    return views


def filter_by_period(views: DataFrame, start: TimeLike, end: TimeLike) -> DataFrame:
    """Return views from ``start`` to ``end`` inclusive. String timestamps are parsed; unparseable rows are dropped.

    If present, ``view_date`` is also filtered for partition pruning, since Spark does not infer that predicate.
    So is ``epoch_second``, because Spark skips row groups on numeric columns but not on ``TIMESTAMP_NTZ``.
    """
    start_ts = time_literal(start)
    end_ts = time_literal(end)
    created_at = col("created_at")
    if dict(views.dtypes)["created_at"] == "string":
        # Zero-padded timestamp strings sort chronologically, so most rows can be filtered out before parsing.
        is_padded = octet_length(created_at) == STANDARD_TEXT_LENGTH
        views = views.filter(
            ~is_padded | created_at.between(format_time(start_ts), format_time(end_ts))
        )
        created_at = parse_time(created_at)
    views = views.filter(created_at.between(start_ts, end_ts))
    if "view_date" in views.columns:
        views = views.filter(
            col("view_date").between(start_ts.cast("date"), end_ts.cast("date"))
        )
    if "epoch_second" in views.columns:
        views = views.filter(
            col("epoch_second").between(
                to_epoch_seconds(start_ts), to_epoch_seconds(end_ts)
            )
        )
    return views


def split_at(views: DataFrame, cutoff: TimeLike) -> tuple[DataFrame, DataFrame]:
    """Split views into those before ``cutoff`` and those at or after it."""
    is_before_cutoff = col("created_at") < time_literal(cutoff)
    return views.filter(is_before_cutoff), views.filter(~is_before_cutoff)


def filter_signed_in(views: DataFrame) -> DataFrame:
    """Return the views with a non-null ``user_id``."""
    return views.filter(col("user_id").isNotNull())


def with_country_and_date(views: DataFrame) -> DataFrame:
    """Uppercase ``country`` and add ``view_date``, the grouping keys used by reports."""
    return views.withColumns(
        {"country": upper("country"), "view_date": col("created_at").cast("date")}
    )


def total_duration() -> Column:
    """Return an aggregate that sums the non-null durations, or 0 if there are none."""
    return coalesce(F.sum("duration_ms"), lit(0)).alias("total_duration_ms")


def count_visitors(views: DataFrame, *keys: str) -> DataFrame:
    """Count exact distinct users per group: ``known_users``, and ``unique_users`` with all anonymous views as one user.

    Deduplicating on (group, user) first distributes a skewed group across all tasks.
    """
    visitors = views.select(*keys, "user_id").distinct()
    return visitors.groupBy(*keys).agg(
        count("*").alias("unique_users"), count("user_id").alias("known_users")
    )


def with_page_columns(
    df: DataFrame, pages: DataFrame, how: str = "left", **columns: Column
) -> DataFrame:
    """Add ``columns``, computed from the page dimension, by joining on ``page_id``."""
    aliased_cols = (expr.alias(name) for name, expr in columns.items())
    return join_dimension(
        df, pages.select(col("id").alias("page_id"), *aliased_cols), "page_id", how
    )


def with_url(df: DataFrame, pages: DataFrame, how: str = "left") -> DataFrame:
    """Add the page's ``url``. Rows with an unknown page get null, or are dropped by an inner join."""
    return with_page_columns(df, pages, how, url=col("url_text"))


def with_url_for_aggregates(aggregates: DataFrame, pages: DataFrame) -> DataFrame:
    """Add ``url`` to per-page aggregates. They have no hot keys, so skip the detection that would recompute them."""
    return aggregates.join(
        pages.selectExpr("id AS page_id", "url_text AS url"), "page_id", "left"
    )


def with_device_name(df: DataFrame, devices: DataFrame) -> DataFrame:
    """Add ``device_name``. Rows with a null or unknown ``device_id`` are kept with a null name."""
    return join_dimension(
        df, devices.selectExpr("id AS device_id", "name AS device_name"), "device_id"
    )


def get_page_ids_by_url(pages: DataFrame, *urls: str) -> dict[str, list[int]]:
    """Map each URL to its page ids (at most one in a valid star schema).

    Filters on the returned ids are pushed down to the scan of the views.
    """
    matches = (
        pages.filter(col("url_text").isin(*urls)).select("url_text", "id").collect()
    )
    return {url: [page.id for page in matches if page.url_text == url] for url in urls}


def filter_pages_by_url_prefix(pages: DataFrame, prefix: str) -> DataFrame:
    """Return the pages whose URL starts with the literal string ``prefix``."""
    return pages.filter(col("url_text").startswith(prefix))


def build_country_date_spine(daily: DataFrame) -> DataFrame:
    """Return every combination of ``country`` and ``view_date`` in ``daily``, so missing days can be zero-filled.

    The dates are passed as a single array, whose size is bounded by the date range rather than by traffic.
    """
    dates = daily.agg(collect_set("view_date")).scalar()
    countries = daily.select("country").distinct().withColumn("dates", dates)
    return countries.select("country", explode("dates").alias("view_date"))
