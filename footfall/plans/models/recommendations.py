"""Item recommendations.

Items that users view consecutively are clustered into communities (the ``shelf`` column). An item's score
for a user is the user's view count in its community times the item's share of that community's popularity,
plus a small global popularity term.

The item ranking within a community is the same for every user. If a user has seen ``n`` of its items, their
top ``k`` unseen items are therefore among its first ``n + k``, and the same holds for the full catalogue.
This gives the exact top ``k`` without a cross join of users and items.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    least,
    lit,
    sequence,
)

from footfall.jobs import job
from footfall.operators.graphs import communities
from footfall.operators.ranking import ranking_order, number_rows, top_k_per_group
from footfall.operators.sessions import moves
from footfall.operators.skew import join_dimension, choose_num_partitions
from footfall.operators.views import (
    filter_pages_by_url_prefix,
    filter_signed_in,
    split_at,
    with_page_columns,
)
from footfall.schemas import EVENTS, PAGES
from footfall.site import ITEM_PREFIX, MODEL_CUTOFF
from footfall.sources.scratch import materialize
from footfall.sources.tables import read_tables

COMMUNITY_ITERATIONS = 3
# Weight of the global popularity term, expressed as an equivalent number of the user's own views.
POPULARITY_VIEWS = 2.0
_CATALOGUE = "all"
_POSITIONS_PER_BLOCK = 10_000


def recommend_items(views: DataFrame, pages: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` unseen items by ``score`` per user. Only users and items with item views are included."""
    views = filter_signed_in(views).select("id", "user_id", "page_id", "created_at")
    item_views = materialize(
        with_page_columns(
            views, filter_pages_by_url_prefix(pages, ITEM_PREFIX), "left_semi"
        )
    )
    view_counts = item_views.groupBy("user_id", "page_id").agg(
        count("*").alias("views")
    )
    counts_with_community = join_dimension(
        view_counts,
        _detect_item_communities(item_views),
        "page_id",
        keys_from=item_views,
    )
    interactions = materialize(
        counts_with_community.withColumn(
            "shelf", coalesce("shelf", "page_id").cast("string")
        )
    )

    item_popularity = interactions.groupBy("page_id", "shelf").agg(
        count("*").alias("users")
    )
    item_memberships = item_popularity.withColumn(
        "shelf", explode(array("shelf", lit(_CATALOGUE)))
    )
    ranked_items = number_rows(
        item_memberships, ["shelf", *ranking_order("users", "page_id")], "position"
    )

    candidates = join_dimension(
        _generate_candidate_positions(interactions, ranked_items, k),
        ranked_items.drop("shelf"),
        "position",
        "inner",
    )
    scored = candidates.groupBy("user_id", "page_id").agg(
        F.max(col("weight") * col("users")).alias("score")
    )
    unseen = scored.join(interactions, ["user_id", "page_id"], "left_anti")
    return top_k_per_group(unseen, ["user_id"], "score", "page_id", k).select(
        "user_id", "place", "page_id", "score"
    )


def _detect_item_communities(item_views: DataFrame) -> DataFrame:
    transitions = moves(item_views).filter("src <> dst")
    bidirectional_transitions = transitions.selectExpr(
        "user_id", "stack(2, src, dst, dst, src) AS (src, dst)"
    )
    edges = bidirectional_transitions.groupBy("src", "dst").agg(
        count_distinct("user_id").alias("weight")
    )
    return communities(edges, COMMUNITY_ITERATIONS).selectExpr(
        "node AS page_id", "community AS shelf"
    )


def _generate_candidate_positions(
    interactions: DataFrame, ranked_items: DataFrame, k: int
) -> DataFrame:
    """Return each user's candidate positions in ``ranked_items``, with the weight to apply to the item's user count."""
    community_stats = ranked_items.groupBy("shelf").agg(
        F.min("position").alias("first"),
        F.max("position").alias("last"),
        F.sum("users").alias("shelf_users"),
    )
    community_views = interactions.selectExpr(
        "user_id", f"stack(2, shelf, views, '{_CATALOGUE}', 0L) AS (shelf, views)"
    )
    user_affinities = community_views.groupBy("user_id", "shelf").agg(
        F.sum("views").alias("views"), count("*").alias("seen")
    )
    interaction_count = interactions.agg(count("*")).scalar()
    ranges = join_dimension(user_affinities, community_stats, "shelf", "inner").select(
        "user_id",
        (
            col("views") / col("shelf_users") + POPULARITY_VIEWS / interaction_count
        ).alias("weight"),
        "first",
        least("last", col("first") + col("seen") + (k - 1)).alias("last"),
    )
    # A crawler's range can span the whole catalogue, so split ranges into blocks and repartition to avoid skew.
    blocks = ranges.withColumn(
        "first", explode(sequence("first", "last", lit(_POSITIONS_PER_BLOCK)))
    )
    positions = sequence(
        "first", least("last", col("first") + (_POSITIONS_PER_BLOCK - 1))
    )
    repartitioned = blocks.repartition(
        choose_num_partitions(interactions), "user_id", "first"
    )
    return repartitioned.select(
        "user_id", "weight", explode(positions).alias("position")
    )


@job
def recommend_pages(
    spark: SparkSession, data_dir: str, *, cutoff: str = MODEL_CUTOFF, k: int = 10
) -> DataFrame:
    """Recommend the item pages each user is most likely to view next, based on views before ``cutoff``."""
    views, pages = read_tables(spark, data_dir, EVENTS, PAGES)
    return recommend_items(split_at(views, cutoff)[0], pages, k)
