"""Compare graph algorithms with single-machine references on graphs with hubs, dangling nodes and long chains."""

import random
from collections import deque

import numpy as np
import pytest

from footfall.operators import graphs
from footfall.operators.graphs import (
    communities,
    connected_components,
    hop_counts,
    page_rank,
    reach_probability,
)
from footfall.plans.journeys.paths import compute_pagerank
from footfall.schemas import EVENTS
from tests.support import assert_same_rows, columns, make_df, collect_sorted, view


def exact_page_rank(weights: dict) -> list[tuple]:
    nodes = sorted({node for edge in weights for node in edge})
    matrix = np.array(
        [[weights.get((src, dst), 0) for dst in nodes] for src in nodes], float
    )
    matrix[matrix.sum(1) == 0] = 1
    matrix /= matrix.sum(1, keepdims=True)
    scores = np.linalg.solve(
        np.eye(len(nodes)) - 0.85 * matrix.T, np.full(len(nodes), 0.15 / len(nodes))
    )
    return list(zip(nodes, scores.tolist()))


def make_weighted_edges(spark, weights: dict):
    return columns(
        spark,
        [(*edge, w) for edge, w in weights.items()],
        src="bigint",
        dst="bigint",
        weight="bigint",
    )


def test_page_rank_matches_exact_solution_on_graph_with_hub(spark, at_scale):
    rng = random.Random(1)
    weights = {
        (rng.choice([0, rng.randrange(30)]), rng.randrange(60)): rng.randint(1, 9)
        for _ in range(200)
    }
    scores = page_rank(make_weighted_edges(spark, weights), 0.85, 1e-7).collect()
    assert_same_rows(scores, exact_page_rank(weights), tolerance=1e-6)


def test_page_rank_counts_only_transitions_between_distinct_pages(spark):
    paths_by_user = {
        1: [1, 2, 2, 3, 1, 2],
        2: [2, 4],
        3: [5, 5],
        4: [6, 7, 6, 7, 6],
        None: [8, 9],
    }
    rows = [
        view(10 * (user or 0) + n, user, page, n)
        for user, path in paths_by_user.items()
        for n, page in enumerate(path)
    ]
    scores = compute_pagerank(
        make_df(spark, EVENTS, [*rows, view(99, 2, 1, 1802)]), 0.85, 1e-7
    ).collect()
    expected = exact_page_rank(
        {(1, 2): 2, (2, 3): 1, (3, 1): 1, (2, 4): 1, (6, 7): 2, (7, 6): 2}
    )
    assert_same_rows(scores, expected, tolerance=1e-6)


def test_page_rank_rejects_non_convergent_damping_factor(spark):
    with pytest.raises(ValueError, match="damping"):
        page_rank(make_weighted_edges(spark, {(1, 2): 1}), 1.0, 1e-7)


def test_reach_probability_is_zero_beyond_step_limit(spark):
    weights = {(n, n - 1): 3 for n in range(1, 15)} | {(n, None): 1 for n in range(15)}
    expected = [(n, 0.75**n if n <= 12 else 0.0) for n in range(15)]
    assert_same_rows(
        reach_probability(make_weighted_edges(spark, weights), [0], 12).collect(),
        expected,
    )


def test_hop_counts_match_bfs_on_long_chain_with_shortcuts(spark):
    rng = random.Random(4)
    chain = [0, *rng.sample(range(1, 5000), 1500)]
    shortcuts = [
        (chain[a], chain[b])
        for a, b in [(30, 200), (700, 40), (650, 900), (899, 1200), (20, 19), (1500, 0)]
    ]
    edges = [
        *zip(chain, chain[1:]),
        *shortcuts,
        (-1, -2),
        (-2, -3),
        (-3, -1),
        (-3, chain[1400]),
    ]
    depths, queue = {0: 0}, deque([0])
    while queue:
        node = queue.popleft()
        for target in (dst for src, dst in edges if src == node and dst not in depths):
            depths[target] = depths[node] + 1
            queue.append(target)
    result_df = hop_counts(
        columns(spark, edges, src="bigint", dst="bigint"),
        columns(spark, [(0,)], node="bigint"),
    )
    assert collect_sorted(result_df) == sorted(depths.items())


def test_connected_components_of_chains_and_stars(spark):
    chain = random.Random(6).sample(range(1000, 2000), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((500, n) for n in range(400, 480)),
        (7, 8),
        (8, 7),
        (9, 9),
    ]
    components = [chain, [500, *range(400, 480)], [7, 8]]
    expected = sorted(
        (node, min(component))
        for component in components
        for node in component
        if node != min(component)
    )
    assert (
        collect_sorted(
            connected_components(columns(spark, edges, src="bigint", dst="bigint"))
        )
        == expected
    )


def test_low_weight_bridge_does_not_merge_communities(spark):
    weights = {
        (src, dst): 5
        for clique in (range(4), range(4, 8))
        for src in clique
        for dst in clique
        if src != dst
    }
    labels = dict(
        communities(
            make_weighted_edges(spark, weights | {(3, 4): 1, (4, 3): 1}), 3
        ).collect()
    )
    assert (
        len({labels[n] for n in range(4)}) == len({labels[n] for n in range(4, 8)}) == 1
    )
    assert labels[0] != labels[7]


def test_reach_probability_does_not_modify_caller_session_config(spark, monkeypatch):
    observed_aqe_settings = set()
    original_materialize = graphs.materialize

    def materialize_spy(df):
        observed_aqe_settings.add(spark.conf.get("spark.sql.adaptive.enabled"))
        return original_materialize(df)

    monkeypatch.setattr(graphs, "materialize", materialize_spy)
    probabilities_df = reach_probability(
        make_weighted_edges(spark, {(1, 2): 1}), [2], 1
    )
    assert observed_aqe_settings == {"true"} and probabilities_df.sparkSession is spark
