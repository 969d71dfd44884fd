"""Navigation path analysis. A transition (move) is a pair of consecutive views within one session."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, count_distinct

from footfall.jobs import job
from footfall.operators.graphs import (
    connected_components,
    hop_counts,
    page_rank,
    reach_probability,
)
from footfall.operators.ranking import with_group_share
from footfall.operators.sessions import moves, build_page_transitions
from footfall.operators.skew import join_dimension
from footfall.operators.views import get_page_ids_by_url, filter_pages_by_url_prefix
from footfall.schemas import EVENTS, PAGES
from footfall.site import HOME_URL, ITEM_PREFIX, PAYMENT_URL
from footfall.sources.scratch import materialize
from footfall.sources.tables import read_table, read_tables


def _build_weighted_edges(transitions: DataFrame) -> DataFrame:
    return transitions.groupBy("src", "dst").agg(count("*").alias("weight"))


def _moves_between_distinct_pages(views: DataFrame) -> DataFrame:
    return moves(views).filter(col("src") != col("dst"))


def count_transitions(views: DataFrame) -> DataFrame:
    """Count transitions and users per ordered page pair, with the pair's share of its source page's transitions."""
    pairs = moves(views).groupBy(
        col("src").alias("from_page_id"), col("dst").alias("to_page_id")
    )
    counts = pairs.agg(
        count("*").alias("moves"), count_distinct("user_id").alias("unique_users")
    )
    return with_group_share(counts, "from_page_id", "moves", "move_share")


def compute_pagerank(views: DataFrame, damping: float, tolerance: float) -> DataFrame:
    """Compute PageRank on the transition graph, excluding self-loops and weighting edges by transition count."""
    return page_rank(
        _build_weighted_edges(_moves_between_distinct_pages(views)), damping, tolerance
    ).withColumnRenamed("node", "page_id")


def compute_click_depth(
    views: DataFrame, pages: DataFrame, url: str = HOME_URL
) -> DataFrame:
    """Compute each page's shortest path length from ``url`` over observed transitions, or null if unreachable."""
    roots = pages.filter(col("url_text") == url).selectExpr("id AS node")
    depths = hop_counts(
        _moves_between_distinct_pages(views).select("src", "dst").distinct(), roots
    )
    return pages.selectExpr("id AS page_id").join(
        depths.withColumnRenamed("node", "page_id"), "page_id", "left"
    )


def cluster_items(views: DataFrame, pages: DataFrame, min_users: int) -> DataFrame:
    """Cluster item pages into connected components, using edges traversed by at least ``min_users`` distinct users."""
    items = filter_pages_by_url_prefix(pages, ITEM_PREFIX).selectExpr("id AS node")
    pairs = _moves_between_distinct_pages(views).selectExpr(
        "least(src, dst) AS src", "greatest(src, dst) AS dst", "user_id"
    )
    edges = materialize(
        pairs.distinct().groupBy("src", "dst").count().filter(col("count") >= min_users)
    )
    for endpoint in ("src", "dst"):
        edges = join_dimension(
            edges, items.withColumnRenamed("node", endpoint), endpoint, "left_semi"
        )
    components = connected_components(edges)
    sizes = components.groupBy(col("component").alias("cluster_id")).agg(
        (count("*") + 1).alias("size")
    )
    members = items.join(components, "node", "left").withColumn(
        "cluster_id", coalesce("component", "node")
    )
    return join_dimension(members, sizes, "cluster_id").selectExpr(
        "node AS page_id", "cluster_id", "coalesce(size, 1) AS cluster_size"
    )


def compute_reach_probability(
    views: DataFrame, pages: DataFrame, url: str, max_steps: int
) -> DataFrame:
    """Compute each page's probability of reaching ``url`` within ``max_steps``, using observed transition rates."""
    probabilities = reach_probability(
        _build_weighted_edges(build_page_transitions(views)),
        get_page_ids_by_url(pages, url)[url],
        max_steps,
    )
    return probabilities.withColumnRenamed("node", "page_id")


@job
def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where users go next from each page."""
    return count_transitions(read_table(spark, data_dir, EVENTS))


@job
def page_importance(
    spark: SparkSession,
    data_dir: str,
    *,
    damping: float = 0.85,
    tolerance: float = 1e-7
) -> DataFrame:
    """Score each page by its PageRank in the observed transition graph."""
    return compute_pagerank(read_table(spark, data_dir, EVENTS), damping, tolerance)


@job
def page_click_depth(
    spark: SparkSession, data_dir: str, *, url: str = HOME_URL
) -> DataFrame:
    """Report each page's click depth from the home page, and which pages are unreachable."""
    return compute_click_depth(*read_tables(spark, data_dir, EVENTS, PAGES), url)


@job
def item_clusters(
    spark: SparkSession, data_dir: str, *, min_users: int = 3
) -> DataFrame:
    """Cluster item pages that users browse together."""
    return cluster_items(*read_tables(spark, data_dir, EVENTS, PAGES), min_users)


@job
def payment_reach_probability(
    spark: SparkSession, data_dir: str, *, url: str = PAYMENT_URL, max_steps: int = 10
) -> DataFrame:
    """Score each page by the probability of reaching the payment page from it within ``max_steps``."""
    return compute_reach_probability(
        *read_tables(spark, data_dir, EVENTS, PAGES), url, max_steps
    )
