"""Approximate maximum inner product search using a hierarchical k-means tree.

The tree is fitted on a bounded sample, and every vector is assigned to a leaf. Each query traverses the tree in
best-bin-first order and is routed to the shards containing the leaves it probes. The number of probes is calibrated
against an exact search of all rows. Vectors are augmented with an extra coordinate that equalises their norms
(Bachrach et al., 2014), so the Euclidean nearest neighbour in the tree is the vector with the largest inner product.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    col,
    collect_list,
    count,
    desc,
    exists,
    explode,
    expr,
    floor,
    forall,
    lit,
    pmod,
    size,
    sqrt,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from footfall.llm.batches import (
    flatten_list_column,
    to_list_column,
    lengths_to_offsets,
    expand_ranges,
    find_run_starts,
)
from footfall.llm.frames import bounded_sample, prepare_join_side, stored
from footfall.llm.kmeans_tree import KMeansTree
from footfall.operators.ranking import top_k_per_group
from footfall.operators.skew import choose_num_partitions

MAX_SAMPLE_VALUES = 2**21
BRANCHING_FACTOR = 16
LEAF_SIZE = 32
TARGET_RECALL = 0.95
CALIBRATION_QUERIES = 256
TILE_ROWS = 16_384

_PROBE_GROWTH_FACTOR = 1.15
_SCORE_BATCH_SIZE = 2**21
_QUERY_BATCH_SIZE = 64
_MATCH_ARROW_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "vec_id": pa.int64(),
        "score": pa.float64(),
        "leaf": pa.int32(),
    }
)
_MATCH_SPARK_SCHEMA = from_arrow_schema(_MATCH_ARROW_SCHEMA)


@dataclass(frozen=True)
class VectorIndex:
    """A k-means tree, the materialised ``rows`` (``vec_id``, ``vector``, ``leaf``) and the row count per node."""

    tree: KMeansTree
    rows: DataFrame
    leaf_sizes: np.ndarray
    dimensions: int


@dataclass(frozen=True)
class Calibration:
    """The number of leaves to probe per query (``visits``) and the ``recall`` it achieved on the sampled queries."""

    visits: int
    recall: float


def build_index(
    vectors: DataFrame,
    sample_values: int = MAX_SAMPLE_VALUES,
    branching_factor: int = BRANCHING_FACTOR,
    leaf_points: int = LEAF_SIZE,
) -> VectorIndex:
    """Index every valid row (``vec_id``, ``embedding``) in a tree fitted on at most ``sample_values`` components.

    A row is dropped if its id is null, or if its vector is null, is all zeros, has a null or non-finite component,
    or does not have the most common dimension. Other columns are ignored, and empty input gives an empty index.
    """
    dimension_stats = _filter_valid_vectors(vectors).groupBy(
        size("vector").alias("length")
    )
    squared_norm = aggregate("vector", lit(0.0), lambda acc, x: acc + x * x)
    dimension_stats = dimension_stats.agg(
        count("*").alias("rows"), sqrt(F.max(squared_norm)).alias("longest")
    )
    dimensions, _, max_norm = dimension_stats.orderBy(
        desc("rows"), "length"
    ).first() or (1, 0, 1.0)
    valid_df = _filter_valid_vectors(vectors, dimensions)

    def augment(points: np.ndarray) -> np.ndarray:
        points = points / max_norm
        return np.column_stack(
            [points, np.sqrt((1 - np.square(points).sum(axis=1)).clip(min=0))]
        )

    sample = _to_matrix(
        bounded_sample(
            valid_df, "vec_id", max(sample_values // dimensions, 1)
        ).toArrow(),
        dimensions,
    )
    tree = KMeansTree(
        augment(sample if len(sample) else np.ones((1, dimensions))),
        branching_factor,
        leaf_points,
    )

    def assign_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column(
                "leaf", pa.array(tree.leaves_of(augment(_to_matrix(batch, dimensions))))
            )

    indexed_df = stored(
        valid_df.mapInArrow(
            assign_leaves, "vec_id long, vector array<double>, leaf int"
        )
    )
    leaf_sizes = dict(indexed_df.groupBy("leaf").count().collect())
    return VectorIndex(
        tree,
        indexed_df,
        np.array([leaf_sizes.get(node, 0) for node in range(len(tree.children))]),
        dimensions,
    )


def calibrate(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    recall: float = TARGET_RECALL,
    trials: int = CALIBRATION_QUERIES,
) -> Calibration:
    """Increase the number of probed leaves until a sample of ``trials`` queries reaches the target ``recall`` at ``k``.

    Ground truth comes from a brute-force search of every row. The target must be met by a margin of two standard errors.
    """
    dimensions = index.dimensions
    sample = bounded_sample(
        _deduplicate_queries(queries, dimensions), "vec_id", trials
    ).toArrow()
    query_ids = sample["vec_id"].to_numpy()
    query_vectors = _to_matrix(sample, dimensions)
    exact_matches = index.rows.mapInArrow(
        lambda batches: (
            matches
            for batch in batches
            for matches in _find_best_matches(query_ids, query_vectors, batch, k)
        ),
        _MATCH_SPARK_SCHEMA,
    )
    true_leaves = dict(
        _top_k_matches(exact_matches, k)
        .groupBy("query_id")
        .agg(collect_list("leaf"))
        .collect()
    )
    true_leaf_ranks = []
    for query_id, query in zip(query_ids, query_vectors, strict=True):
        if query_id in true_leaves:
            rank_by_leaf = {
                leaf: rank
                for rank, leaf in enumerate(
                    _iter_leaves_best_first(index.tree, index.leaf_sizes, query), 1
                )
            }
            true_leaf_ranks.append(
                np.array([rank_by_leaf[leaf] for leaf in true_leaves[query_id]])
            )
    num_probes = 1
    while True:
        recalls = np.array(
            [(ranks <= num_probes).mean() for ranks in true_leaf_ranks] or [1.0]
        )
        if recalls.mean() - 2 * recalls.std() / math.sqrt(len(recalls)) >= min(
            recall, 1
        ):
            return Calibration(num_probes, float(recalls.mean()))
        num_probes = math.ceil(num_probes * _PROBE_GROWTH_FACTOR)


def search(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    num_probes: int,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Find the top ``k`` inner products for each query (``vec_id``, ``embedding``) in its best ``num_probes`` leaves.

    Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and the exact ``score`` in double precision. Ties are broken
    by the lower id. A query never matches its own id, and probes more leaves if needed to return ``k`` rows.
    Queries that fail the index's validation return no rows. Queries are deduplicated by id, keeping the greatest
    vector. Indexed rows with duplicate ids remain separate candidates.

    Each task compares at most about ``tile_rows`` rows with as many queries. To handle skew, a large leaf is split
    across several shards, and a hot shard is replicated to several tasks.
    """
    tree = index.tree
    leaf_sizes = index.leaf_sizes
    dimensions = index.dimensions
    leaf_offsets = lengths_to_offsets(leaf_sizes)
    rows_per_shard = min(
        tile_rows,
        int(leaf_offsets[-1]) // queries.sparkSession.sparkContext.defaultParallelism
        + 1,
    )
    first_shards = leaf_offsets[:-1] // rows_per_shard
    shard_counts = (leaf_offsets[1:] - 1) // rows_per_shard - first_shards + 1

    def plan_probes(query: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query's target shards, the number of leaves to probe in each, and those leaves."""
        visited, num_candidates = [], 0
        for leaf in _iter_leaves_best_first(tree, leaf_sizes, query):
            visited.append(leaf)
            num_candidates += leaf_sizes[leaf]
            if len(visited) >= num_probes and num_candidates > k:
                break
        leaves = np.sort(np.array(visited, np.int32))
        shards = expand_ranges(first_shards[leaves], shard_counts[leaves])
        starts = find_run_starts(shards)
        return (
            shards[starts],
            np.diff(starts, append=len(shards)),
            np.repeat(leaves, shard_counts[leaves]),
        )

    def route_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _QUERY_BATCH_SIZE):
                query_batch = batch.slice(start, _QUERY_BATCH_SIZE)
                shards, counts, leaves = zip(
                    *map(plan_probes, _to_matrix(query_batch, dimensions))
                )
                query_batch = query_batch.take(
                    np.repeat(
                        np.arange(len(query_batch)),
                        [len(query_shards) for query_shards in shards],
                    )
                )
                query_batch = query_batch.append_column(
                    "shard", pa.array(np.concatenate(shards))
                )
                yield query_batch.append_column(
                    "leaves",
                    to_list_column(np.concatenate(leaves), np.concatenate(counts)),
                )

    def search_tile(tile_queries: pa.Table, rows: pa.Table) -> pa.Table:
        query_ids = tile_queries["vec_id"].to_numpy()
        query_vectors = _to_matrix(tile_queries, dimensions)
        return pa.Table.from_batches(
            _find_best_matches(
                query_ids, query_vectors, rows, k, tile_queries["leaves"]
            ),
            _MATCH_ARROW_SCHEMA,
        )

    routes = _deduplicate_queries(queries, dimensions)
    # Tree traversal is expensive relative to a query's size in bytes, so Spark would coalesce too many into one task.
    routes = routes.repartition(choose_num_partitions(routes), xxhash64("vec_id"))
    routes = stored(
        routes.mapInArrow(
            route_queries,
            "vec_id long, vector array<double>, shard long, leaves array<int>",
        )
    )
    salt_counts = prepare_join_side(
        routes.groupBy("shard").agg(ceil(count("*") / tile_rows).alias("lanes"))
    )
    routes = routes.join(salt_counts, "shard").withColumn(
        "lane", pmod(xxhash64("vec_id"), "lanes")
    )
    row_position = _lookup_by_leaf(leaf_offsets) + pmod(
        xxhash64("vec_id", "vector"), _lookup_by_leaf(leaf_sizes)
    )
    shards = index.rows.withColumn("shard", floor(row_position / rows_per_shard)).join(
        salt_counts, "shard"
    )
    shards = shards.withColumn("lane", explode(expr("sequence(0L, lanes - 1)")))
    tiles = (
        routes.drop("lanes")
        .groupBy("shard", "lane")
        .cogroup(shards.drop("lanes").groupBy("shard", "lane"))
    )
    return _top_k_matches(
        tiles.applyInArrow(search_tile, _MATCH_SPARK_SCHEMA), k
    ).selectExpr("query_id", "place AS rank", "vec_id", "score")


def _filter_valid_vectors(
    vectors: DataFrame, dimensions: int | None = None
) -> DataFrame:
    df = vectors.select(
        col("vec_id").cast("long"),
        col("embedding").cast("array<double>").alias("vector"),
    )
    # Spark orders NaN above infinity, so this comparison rejects both.
    is_finite = forall("vector", lambda value: F.abs(value) < math.inf)
    df = df.where(
        col("vec_id").isNotNull()
        & is_finite
        & exists("vector", lambda value: value != 0)
    )
    return df if dimensions is None else df.where(size("vector") == dimensions)


def _deduplicate_queries(queries: DataFrame, dimensions: int) -> DataFrame:
    return (
        _filter_valid_vectors(queries, dimensions)
        .groupBy("vec_id")
        .agg(F.max("vector").alias("vector"))
    )


def _to_matrix(rows: pa.RecordBatch | pa.Table, dimensions: int) -> np.ndarray:
    return flatten_list_column(rows["vector"])[0].reshape(-1, dimensions)


def _lookup_by_leaf(values: np.ndarray) -> Column:
    return expr(f"array({', '.join(f'{value}L' for value in values)})[leaf]")


def _top_k_matches(matches: DataFrame, k: int) -> DataFrame:
    return top_k_per_group(matches, ["query_id"], "score", "vec_id", k)


def _iter_leaves_best_first(
    tree: KMeansTree, leaf_sizes: np.ndarray, query: np.ndarray
) -> Iterator[int]:
    """Iterate over the non-empty leaves in best-bin-first order."""
    return (
        leaf
        for leaf in tree.best_bins(np.append(query / np.linalg.norm(query), 0))
        if leaf_sizes[leaf]
    )


def _find_best_matches(
    query_ids: np.ndarray,
    queries: np.ndarray,
    rows: pa.RecordBatch | pa.Table,
    k: int,
    visited_leaves: pa.ChunkedArray | None = None,
) -> Iterator[pa.RecordBatch]:
    """Yield each query's top ``k`` matches in ``rows``, restricted to its ``visited_leaves`` if given.

    Candidates are selected with a matrix product. Its rounding error depends on a row's position in the matrix, so
    candidates are then rescored component by component to ensure that identical vectors tie exactly.
    """
    if not len(rows):
        return
    vec_ids = rows["vec_id"].to_numpy()
    leaves = rows["leaf"].to_numpy()
    points = _to_matrix(rows, queries.shape[1])
    tolerance = (
        4
        * queries.shape[1]
        * np.finfo(float).eps
        * np.linalg.norm(points, axis=1).max()
    )
    batch_size = max(_SCORE_BATCH_SIZE // len(rows), 1)
    effective_k = min(k, len(rows))
    for start in range(0, len(queries), batch_size):
        batch_ids, query_batch = (
            query_ids[start : start + batch_size],
            queries[start : start + batch_size],
        )
        if visited_leaves is None:
            approx_scores = query_batch @ points.T
        else:
            approx_scores = _score_visited_leaves(
                query_batch, visited_leaves.slice(start, batch_size), points, leaves
            )
        approx_scores[batch_ids[:, None] == vec_ids] = -np.inf
        kth_best = np.partition(approx_scores, -effective_k, axis=1)[:, -effective_k]
        min_scores = (kth_best - tolerance * np.linalg.norm(query_batch, axis=1)).clip(
            min=np.finfo(float).min
        )
        query_idx, point_idx = np.nonzero(approx_scores >= min_scores[:, None])
        scores = sum(
            query_batch[query_idx, axis] * points[point_idx, axis]
            for axis in range(points.shape[1])
        )
        order = np.lexsort((vec_ids[point_idx], -scores, query_idx))
        top_k = order[np.arange(len(order)) - query_idx.searchsorted(query_idx) < k]
        columns = [
            batch_ids[query_idx[top_k]],
            vec_ids[point_idx[top_k]],
            scores[top_k],
            leaves[point_idx[top_k]],
        ]
        yield pa.record_batch(columns, schema=_MATCH_ARROW_SCHEMA)


def _score_visited_leaves(
    queries: np.ndarray,
    visited_leaves: pa.ChunkedArray,
    points: np.ndarray,
    leaves: np.ndarray,
) -> np.ndarray:
    """Return the query-by-point inner product matrix, with ``-inf`` for points outside a query's visited leaves."""
    visited, counts = flatten_list_column(visited_leaves)
    queries_by_leaf = np.repeat(np.arange(len(queries)), counts)[
        np.argsort(visited, kind="stable")
    ]
    points_by_leaf = np.argsort(leaves, kind="stable")
    num_nodes = max(visited.max(), leaves.max()) + 1
    query_offsets, point_offsets = (
        lengths_to_offsets(np.bincount(leaf_ids, minlength=num_nodes))
        for leaf_ids in (visited, leaves)
    )
    scores = np.full((len(queries), len(points)), -np.inf)
    for leaf in np.flatnonzero(np.diff(query_offsets) * np.diff(point_offsets)):
        query_idx = queries_by_leaf[query_offsets[leaf] : query_offsets[leaf + 1]]
        point_idx = points_by_leaf[point_offsets[leaf] : point_offsets[leaf + 1]]
        scores[np.ix_(query_idx, point_idx)] = queries[query_idx] @ points[point_idx].T
    return scores
