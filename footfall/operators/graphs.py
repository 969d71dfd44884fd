"""Iterative graph algorithms on edges ``(src, dst)``, implemented as repeated joins and aggregations.

Several iterations run as one Spark query, whose result is materialized to the shared scratch directory. This
keeps query plans short, and a lost executor costs at most the iterations since the last write.
"""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import reduce, wraps

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    try_add,
    when,
    zeroifnull,
)

from footfall.operators.ranking import most_frequent, with_group_share
from footfall.operators.skew import (
    fits_broadcast,
    find_hot_keys,
    null_safe_isin,
    join_dimension,
    choose_num_partitions,
)
from footfall.session import (
    SHUFFLE_PARTITIONS_SETTING,
    configured,
    bind_to_session,
    create_isolated_session,
)
from footfall.sources.scratch import materialize, materialize_with_aggregates

STEPS_PER_QUERY = 10
# Every iteration of a traversal has the same plan, so AQE is unnecessary and the generated code can be reused.
_TRAVERSAL_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.codegen.useIdInClassName": "false",
}


def _in_isolated_session(walk: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Run a graph traversal in an isolated session so that its configuration does not affect concurrent queries."""

    @wraps(walk)
    def wrapper(edges: DataFrame, *args, **kwargs) -> DataFrame:
        spark = edges.sparkSession
        return bind_to_session(
            spark,
            walk(
                bind_to_session(create_isolated_session(spark), edges), *args, **kwargs
            ),
        )

    return wrapper


@contextmanager
def _edge_joiner(
    edges: DataFrame, how: str = "inner"
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that joins rows with a unique ``node`` to that node's materialized outgoing edges.

    Edges too large to broadcast are shuffled and sorted once for all iterations. The edges of a hot node are
    salted (``lane``), and the node's row is replicated for each salt value.
    """
    spark = edges.sparkSession
    join_condition = col("node") == col("src")
    num_partitions = choose_num_partitions(edges)
    conf = {**_TRAVERSAL_CONF, SHUFFLE_PARTITIONS_SETTING: str(num_partitions)}
    if fits_broadcast(edges):
        with configured(spark, conf):
            yield lambda nodes: nodes.join(broadcast(edges), join_condition, how)
        return

    hot_keys = find_hot_keys(edges, "src")
    partition_keys = ["src"]
    if hot_keys:
        salt = when(
            null_safe_isin("src", hot_keys), pmod(F.hash("dst"), lit(num_partitions))
        ).otherwise(0)
        edges, partition_keys = edges.withColumn("lane", salt), ["src", "lane"]
    edges = edges.repartition(num_partitions, *partition_keys).sortWithinPartitions(
        *partition_keys
    )

    def join_edges(nodes: DataFrame) -> DataFrame:
        if not hot_keys:
            return nodes.join(edges, join_condition, how)
        salts = sequence(
            lit(0),
            when(null_safe_isin("node", hot_keys), num_partitions - 1).otherwise(0),
        )
        return nodes.withColumn("copy", explode(salts)).join(
            edges, join_condition & expr("copy = lane"), how
        )

    with configured(spark, conf):
        edges.persist()
        try:
            yield join_edges
        finally:
            edges.unpersist()


def _add_self_loops(edges: DataFrame) -> DataFrame:
    """Add a self-loop with zero ``share`` to every node so that the node appears in each iteration's result."""
    nodes = edges.select(explode(array("src", "dst")).alias("src")).dropna().distinct()
    self_loops = nodes.selectExpr("src", "src AS dst", "0D AS share", "true AS is_stay")
    return (
        edges.dropna()
        .selectExpr("src", "dst", "share", "false AS is_stay")
        .unionByName(self_loops)
    )


@_in_isolated_session
def page_rank(edges: DataFrame, damping: float, tolerance: float) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node``, given distinct edges with a ``weight``.

    Teleportation and dangling nodes distribute rank uniformly, so the scores are the solution of
    x = 1 + damping * P'x, normalized to sum to 1. That form needs no global sum between iterations.
    Iteration stops when no score has a relative change greater than ``tolerance``.
    """
    if not 0 <= damping < 1 or tolerance <= 0:
        raise ValueError(
            "damping must be at least 0 and below 1, and tolerance above 0"
        )
    edges, num_nodes = materialize_with_aggregates(
        _add_self_loops(with_group_share(edges, "src", "weight", "share")),
        count_if("is_stay"),
    )
    scores = edges.filter("is_stay").selectExpr("src AS node", "1D AS score")
    if not num_nodes:
        return scores
    aggregations = [
        (1 + damping * F.sum(col("score") * col("share"))).alias("score"),
        F.max(when(col("is_stay"), col("score"))).alias("before"),
    ]
    with _edge_joiner(edges) as join_edges:
        remaining_steps = STEPS_PER_QUERY
        while True:
            for _ in range(min(remaining_steps, STEPS_PER_QUERY)):
                scores = (
                    join_edges(scores)
                    .groupBy(col("dst").alias("node"))
                    .agg(*aggregations)
                )
            scores, max_change, mass, previous_mass = materialize_with_aggregates(
                scores,
                expr("max(abs(score - before) / score)"),
                F.sum("score"),
                F.sum("before"),
            )
            if max_change <= tolerance:
                return scores.select("node", (col("score") / mass).alias("score"))
            remaining_steps = math.ceil(math.log(tolerance / max_change, damping))
            # The total mass converges most slowly, so rescale the incoming rank to the steady-state total.
            scale_factor = num_nodes / (num_nodes + previous_mass - mass)
            scores = scores.select(
                "node", (1 + scale_factor * (col("score") - 1)).alias("score")
            )


@_in_isolated_session
def reach_probability(edges: DataFrame, goals: list[int], steps: int) -> DataFrame:
    """Compute the ``probability`` that a random walk from each ``node`` reaches any of ``goals`` within ``steps`` steps.

    Edges must be distinct and have a ``weight``. An edge with a null ``dst`` represents exiting the graph for good.
    """
    edges = materialize(
        _add_self_loops(with_group_share(edges, "src", "weight", "share"))
    )
    is_goal = col("node").isin(goals)

    def set_goal_probability(df: DataFrame) -> DataFrame:
        return df.withColumn(
            "probability", when(is_goal, 1.0).otherwise(col("probability"))
        )

    probabilities = set_goal_probability(
        edges.filter("is_stay").selectExpr("src AS node", "0D AS probability")
    )
    weighted_sum = F.sum(col("probability") * col("share")).alias("probability")
    with _edge_joiner(
        edges.selectExpr("dst AS src", "src AS dst", "share")
    ) as join_reversed_edges:
        for completed_steps in range(0, steps, STEPS_PER_QUERY):
            for _ in range(min(STEPS_PER_QUERY, steps - completed_steps)):
                probabilities = set_goal_probability(
                    join_reversed_edges(probabilities)
                    .groupBy(col("dst").alias("node"))
                    .agg(weighted_sum)
                )
            probabilities = materialize(probabilities)
    return probabilities


@_in_isolated_session
def hop_counts(edges: DataFrame, roots: DataFrame) -> DataFrame:
    """Compute the ``depth`` of each ``node`` reachable from ``roots``: its minimum number of hops from any root.

    After ``n`` iterations, all depths up to ``n`` are final, and the edges into those nodes are pruned. The
    first few levels cover most of a site, so the long tail is searched in a small graph.
    """
    edges, roots = materialize(edges.withColumn("length", lit(1))), bind_to_session(
        edges.sparkSession, roots
    )
    reached = roots.selectExpr("node", "0 AS depth")
    finalized = []
    finalized_depth = 0
    steps = 3
    aggregations = [F.min("depth").alias("depth"), F.min("before").alias("before")]
    while True:
        with _edge_joiner(edges, "left") as join_edges:
            for _ in range(steps):
                candidate_depths = join_edges(reached).selectExpr(
                    "stack(2, node, depth, depth, dst, depth + length, NULL) AS (node, depth, before)"
                )
                reached = (
                    candidate_depths.filter("node IS NOT NULL")
                    .groupBy("node")
                    .agg(*aggregations)
                )
            reached, has_changed = materialize_with_aggregates(
                reached, expr("bool_or(depth IS DISTINCT FROM before)")
            )
        if not has_changed:
            return reduce(DataFrame.union, finalized, reached).drop("before")
        finalized_depth = finalized_depth + steps
        steps = STEPS_PER_QUERY
        targets = reached.withColumnRenamed("node", "dst")
        edges = materialize(
            join_dimension(
                edges,
                targets.filter(col("depth") <= finalized_depth),
                "dst",
                "left_anti",
            )
        )
        edges = materialize(_shortcut_chains(edges, targets))
        finalized.append(reached.filter(col("depth") < finalized_depth))
        reached = reached.filter(col("depth") >= finalized_depth)


def _shortcut_chains(edges: DataFrame, reached: DataFrame) -> DataFrame:
    """Reroute the outgoing edges of each unreached node of in-degree 1 to start at its predecessor, summing lengths.

    No depth changes and no edge is added, but a chain, such as one left by a crawler, takes half as many hops.
    """
    in_degrees = edges.groupBy("dst").agg(
        count("*").alias("ways"),
        F.min("src").alias("entry"),
        F.min("length").alias("lead_in"),
    )
    chain_nodes = (
        in_degrees.filter("ways = 1")
        .join(reached, "dst", "left_anti")
        .withColumnRenamed("dst", "src")
    )
    rerouted = join_dimension(edges, chain_nodes, "src").groupBy(
        coalesce("entry", "src").alias("src"), "dst"
    )
    # Lengths can overflow only on a cycle that has no incoming edges.
    return rerouted.agg(
        F.min(try_add("length", zeroifnull("lead_in"))).alias("length")
    ).dropna()


@_in_isolated_session
def communities(edges: DataFrame, passes: int) -> DataFrame:
    """Assign a ``community`` to each ``node`` by label propagation over edges given in both directions with a ``weight``.

    Each node takes the label with the most votes. A vote is divided by the square root of the voter's total
    weight, so that a best-seller does not pull the whole catalogue into its community.
    """
    votes = with_group_share(edges, "src", "weight", "share").selectExpr(
        "src", "dst", "sqrt(weight * share) AS vote"
    )
    self_votes = votes.groupBy("src").agg(
        col("src").alias("dst"), F.max("vote").alias("vote")
    )
    # Decimal sums do not depend on order, so tie-breaking is deterministic across runs.
    votes = materialize(
        votes.union(self_votes).withColumn("vote", col("vote").cast("decimal(18,6)"))
    )
    labels = votes.filter("src = dst").selectExpr("src AS node", "src AS community")
    with _edge_joiner(votes) as join_edges:
        for _ in range(passes):
            vote_totals = (
                join_edges(labels)
                .groupBy(col("dst").alias("node"), "community")
                .agg(F.sum("vote").alias("votes"))
            )
            labels = vote_totals.groupBy("node").agg(
                most_frequent("community", "votes").alias("community")
            )
        return materialize(labels)


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` that is connected to a smaller one, with the smallest connected node as its ``component``.

    Uses the alternating large-star and small-star algorithm (Kiveris et al., 2014). The edge count never
    increases, and the number of iterations is logarithmic in the length of a chain.
    """
    links = materialize(
        edges.filter("src <> dst").selectExpr(
            "greatest(src, dst) AS high", "least(src, dst) AS low"
        )
    )
    while not _is_star_forest(links):
        large_star = join_dimension(
            links, _find_min_neighbours(links).withColumnRenamed("high", "low"), "low"
        )
        links = large_star.selectExpr("high", "coalesce(lowest, low) AS low").distinct()
        small_star = join_dimension(links, _find_min_neighbours(links), "high")
        links = materialize(
            small_star.selectExpr(
                "if(low = lowest, high, low) AS high", "lowest AS low"
            ).distinct()
        )
    return links.selectExpr("high AS node", "low AS component")


def _find_min_neighbours(links: DataFrame) -> DataFrame:
    return links.groupBy("high").agg(F.min("low").alias("lowest"))


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node that links to a smaller one has no other link."""
    endpoints = links.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    return (
        endpoints.groupBy("node")
        .agg(expr("bool_or(is_high) AND count(*) > 1 AS is_open"))
        .filter("is_open")
        .isEmpty()
    )
