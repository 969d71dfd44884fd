"""Reports on the flat table's URLs: search terms and URLs that differ only in case."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    lower,
    regexp_replace,
    trim,
)

from footfall.functions.urls import decode_form_value, extract_query_param
from footfall.jobs import job
from footfall.operators.costly import with_column_computed_once
from footfall.operators.ranking import most_frequent
from footfall.operators.skew import bloom_filter_semi_join
from footfall.schemas import FLAT_VIEWS
from footfall.site import SEARCH_PARAMETER, SEARCH_PREFIX
from footfall.sources.scratch import materialize
from footfall.sources.tables import read_table

# Caps the Bloom filter at 2 MiB, for a false positive rate of about 10% at two million URLs with case variants.
_VARIANT_FILTER_WORDS = 2**18


def count_search_terms(
    flat_views: DataFrame,
    prefix: str = SEARCH_PREFIX,
    parameter: str = SEARCH_PARAMETER,
) -> DataFrame:
    """Count searches and users per decoded, lower-cased term. Empty and undecodable terms are dropped."""
    searches = flat_views.filter(col("url").startswith(prefix))
    encoded = searches.withColumn("encoded", extract_query_param(col("url"), parameter))
    term = trim(regexp_replace(lower(decode_form_value(col("encoded"))), " +", " "))
    return (
        with_column_computed_once(encoded, "term", term)
        .filter(col("term") != "")
        .groupBy("term")
        .agg(
            count("*").alias("searches"),
            count_distinct("user_id").alias("unique_users"),
        )
    )


def find_case_variants(flat_views: DataFrame) -> DataFrame:
    """Find URLs with multiple case variants and aggregate them as a case-insensitive database would.

    Counting distinct users shuffles nearly one row per view, so a URL-only first pass limits it to those URLs.
    """
    views = flat_views.filter(col("url").isNotNull())
    folded_url = lower("url").alias("folded_url")
    url_counts = views.groupBy("url").agg(count("*").alias("views"))
    url_groups = url_counts.groupBy(folded_url).agg(
        count("*").alias("spellings"),
        most_frequent("url", "views").alias("top_spelling"),
        F.sum("views").alias("views"),
    )
    variants = materialize(url_groups.filter(col("spellings") > 1))
    candidates = bloom_filter_semi_join(
        views.select(folded_url, "user_id"),
        variants,
        "folded_url",
        _VARIANT_FILTER_WORDS,
    )
    user_counts = candidates.groupBy("folded_url").agg(
        count_distinct("user_id").alias("unique_users")
    )
    return variants.join(user_counts, "folded_url")


@job
def search_terms(
    spark: SparkSession,
    data_dir: str,
    *,
    prefix: str = SEARCH_PREFIX,
    parameter: str = SEARCH_PARAMETER
) -> DataFrame:
    """Report searches and unique users per site search term."""
    return count_search_terms(
        read_table(spark, data_dir, FLAT_VIEWS), prefix, parameter
    )


@job
def url_case_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report URLs that differ only in case, with their combined views and users."""
    return find_case_variants(read_table(spark, data_dir, FLAT_VIEWS))
