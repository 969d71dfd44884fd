"""Check that the skew-resistant operators match their naive single-task equivalents."""

import random
from itertools import accumulate
from statistics import median

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    lag,
    lead,
    pmod,
    spark_partition_id,
    when,
)

from footfall.operators import unique_inserts
from footfall.operators.ordered import OrderedGroups
from footfall.operators.ranking import (
    assign_ids,
    split_into_ranges,
    number_rows,
    top_k_per_group,
)
from footfall.operators.sessions import build_activity_spans, merge_spans, sessionize
from footfall.operators.skew import (
    find_hot_keys,
    join_dimension,
    bloom_filter_semi_join,
)
from footfall.operators.unique_inserts import select_insertable_rows
from footfall.plans.journeys.sessions import summarize_sessions
from footfall.plans.quality.lateness import with_delay
from footfall.schemas import EVENTS
from tests.support import columns, make_df, get_executed_plan, collect_sorted, view


@pytest.fixture
def skewed(spark):
    """Return 900 rows in which key 0 and the null key each account for a third."""
    key = expr("CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id % 100 + 1 END")
    return spark.range(0, 900, 1, 4).select(
        "id", key.alias("key"), pmod(F.hash("id"), 50).alias("value")
    )


def test_keys_exceeding_average_partition_size_are_hot(skewed, at_scale):
    assert set(find_hot_keys(skewed, "key")) == {0, None}
    assert find_hot_keys(skewed, "id") == find_hot_keys(skewed.limit(0), "key") == []


def test_small_table_has_no_hot_keys(skewed):
    assert find_hot_keys(skewed, "key") == []


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_skew_join_matches_plain_join(spark, skewed, at_scale, how):
    dimension = spark.range(0, 60).selectExpr("id AS key", "id * 2 AS double")
    joined = join_dimension(skewed, dimension, "key", how)
    assert "Union" in get_executed_plan(
        joined
    ) and "SortMergeJoin" in get_executed_plan(joined)
    assert collect_sorted(joined) == collect_sorted(skewed.join(dimension, "key", how))


def test_only_small_dimensions_are_broadcast(spark, skewed):
    small, large = (spark.range(size).selectExpr("id AS key") for size in (10, 10**9))
    assert "Broadcast" in get_executed_plan(join_dimension(skewed, small, "key"))
    assert "Broadcast" not in get_executed_plan(join_dimension(skewed, large, "key"))


@pytest.mark.parametrize("hot", [[], [0], [0, 2, 12345]])
def test_sliced_windows_match_plain_windows(skewed, at_scale, hot):
    df, value = skewed.dropna(), col("value")
    sparse_id = when(value > 45, col("id"))
    groups = (
        OrderedGroups.of(df, "key", ["id"], hot)
        .with_neighbours("value", "id")
        .with_running_sum(so_far=value)
        .with_running_max(latest=sparse_id)
        .with_group_sum(total=value)
    )
    window = Window.partitionBy("key").orderBy("id")
    window_exprs = (
        lag(value),
        lead(value),
        lag("id"),
        lead("id"),
        F.sum(value),
        F.max(sparse_id),
    )
    expected = df.select(
        "*",
        *(f.over(window) for f in window_exprs),
        F.sum(value).over(Window.partitionBy("key")),
    )
    assert collect_sorted(groups.rows()) == collect_sorted(expected)


def test_burst_within_one_second_is_spread_across_partitions(spark, at_scale):
    views = make_df(
        spark, EVENTS, [view(n, 17, n % 3) for n in range(800)] + [view(900, 5, 1)]
    )
    slices = (
        sessionize(views)
        .sliced.withColumn("task", spark_partition_id())
        .groupBy("_slice", "task")
        .count()
    )
    _, partition_ids, sizes = zip(*slices.collect())
    assert max(sizes) < 200 and len(set(partition_ids)) == len(partition_ids)
    assert collect_sorted(summarize_sessions(views).drop("started_at", "ended_at")) == [
        (5, 1, 1, 1, 1, 1, 100),
        (17, 1, 0, 1, 800, 3, 80_000),
    ]


def test_incrementally_merged_spans_match_sessions(spark):
    rng = random.Random(2)
    rows = [
        view(
            n, rng.choice([1, 2, None]), 1, 900 * rng.randrange(200) + rng.randrange(2)
        )
        for n in range(200)
    ]
    first = make_df(spark, EVENTS, rows[:100])
    second = make_df(spark, EVENTS, rows[100:])
    merged = merge_spans(
        merge_spans(build_activity_spans(first)).union(build_activity_spans(second))
    )
    assert collect_sorted(merged) == collect_sorted(
        summarize_sessions(first.union(second)).select(*merged.columns)
    )


def test_delay_is_measured_from_max_median_of_preceding_blocks(spark, at_scale):
    rng = random.Random(8)
    ids = sorted(rng.sample(range(-(10**6), 10**6), 300))
    seconds = [n + rng.randrange(60) for n in range(300)]
    delays = with_delay(
        make_df(
            spark, EVENTS, [view(n, 1, 1, second) for n, second in zip(ids, seconds)]
        ),
        7,
    )
    watermarks = [
        0,
        *accumulate(
            (median(seconds[start : start + 7]) for start in range(0, 300, 7)), max
        ),
    ]
    expected = [
        max(watermarks[arrival // 7] - second, 0)
        for arrival, second in enumerate(seconds)
    ]
    assert collect_sorted(delays.select("id", "delay_seconds")) == list(
        zip(ids, expected)
    )


def test_all_rows_of_multi_block_backlog_are_late(spark, at_scale):
    seconds = [*range(10_000, 10_062), *range(620), *range(10_062, 10_100)]
    delays = with_delay(
        make_df(
            spark, EVENTS, [view(n, 1, 1, second) for n, second in enumerate(seconds)]
        )
    )
    expected = [0] * 62 + [10_046 - second for second in range(620)] + [0] * 38
    assert collect_sorted(delays.select("id", "delay_seconds")) == list(
        enumerate(expected)
    )
    assert "SinglePartition" not in get_executed_plan(delays)


def test_bloom_filter_semi_join_keeps_all_matches_without_sort_merge_join(
    spark, at_scale
):
    df = spark.range(100_000).selectExpr("id", "id div 2 AS key")
    filtered = bloom_filter_semi_join(
        df, spark.range(0, 50_000, 10).selectExpr("id AS key"), "key"
    )
    assert "SortMergeJoin" not in get_executed_plan(filtered)
    assert (
        filtered.filter("key % 10 = 0").count() == 10_000 and filtered.count() < 10_100
    )


def test_top_k_per_group_applies_partial_limit_before_shuffle(skewed):
    top_k = top_k_per_group(skewed, ["key"], "value", "id", 2)
    assert "Partial" in next(
        line
        for line in reversed(get_executed_plan(top_k).splitlines())
        if "WindowGroupLimit" in line
    )
    expected = sorted(
        (row for row in skewed.collect() if row.key == 0),
        key=lambda row: (-row.value, row.id),
    )[:2]
    assert [row.id for row in top_k.filter("key = 0").orderBy("place").collect()] == [
        row.id for row in expected
    ]


def test_row_numbers_are_consecutive_across_partitions(skewed, at_scale):
    numbered = number_rows(skewed, [desc("value"), "id"], "n", after=2**40)
    assert "SinglePartition" not in get_executed_plan(numbered)
    sorted_rows = sorted(numbered.collect(), key=lambda row: (-row.value, row.id))
    assert [row.n for row in sorted_rows] == list(range(2**40 + 1, 2**40 + 901))


@pytest.mark.parametrize(
    "arrivals", [[], [-5, -4, 0, 7], [1, 2, 3001], [-(2**63), 0, 2**63 - 1]]
)
def test_assigned_ids_are_consecutive_in_arrival_order(spark, arrivals):
    df = columns(spark, [(arrival,) for arrival in arrivals], arrival="bigint")
    ids = [row_id for _, row_id in collect_sorted(assign_ids(df, "arrival", after=100))]
    assert ids == list(range(101, 101 + len(arrivals)))


def test_assign_ids_allows_max_bigint_and_raises_on_overflow(spark):
    df = columns(spark, [(1,), (2,)], arrival="bigint")
    assert [
        row_id
        for _, row_id in collect_sorted(assign_ids(df, "arrival", after=2**63 - 3))
    ] == [2**63 - 2, 2**63 - 1]
    with pytest.raises(OverflowError, match="no room for 2 more rows"):
        assign_ids(df, "arrival", after=2**63 - 2)


def test_ranges_are_balanced_despite_outliers(spark):
    values = [*range(299), 10**18 + 1]
    df = columns(spark, [(n,) for n in values], n="bigint")
    parts = [
        collect_sorted(df.filter(in_range))
        for in_range in split_into_ranges(df, "n", 3)
    ]
    assert [n for part in parts for [n] in part] == values
    assert len(parts) == 3 and all(95 <= len(part) <= 105 for part in parts)
    assert [len(split_into_ranges(df.limit(size), "n", 3)) for size in (0, 1)] == [0, 1]


def insert_sequentially(candidates, existing):
    used_keys = [{a for a, _ in existing}, {b for _, b in existing}]
    for arrival, a, b in sorted(candidates):
        if a not in used_keys[0] and b not in used_keys[1]:
            used_keys[0].add(a)
            used_keys[1].add(b)
            yield arrival, a, b


@pytest.mark.parametrize(
    ("keys", "block_rows"),
    [
        pytest.param(
            [((n * 7919) % 61, (n * n) % 53) for n in range(300)], 40, id="tangle"
        ),
        pytest.param(
            [(n // 2, (n + 1) // 2) for n in range(5001)], 2001, id="long chain"
        ),
        pytest.param(
            [
                (k + n // 2, k + (n + 1) // 2)
                for n in range(30)
                for k in range(0, 4000, 20)
            ],
            30,
            id="chains",
        ),
        pytest.param(
            [(n // 2 % 37, (n + 1) // 2 % 41) for n in range(150)],
            45,
            id="rivals blocks apart",
        ),
    ],
)
def test_bulk_insert_ignore_matches_sequential_inserts(spark, keys, block_rows):
    candidates = [(n, 2**60 + a, f"u{b}") for n, (a, b) in enumerate(keys)]
    existing = [(2**60 + 3, "u9")]
    insertable = select_insertable_rows(
        columns(
            spark, candidates, arrival="bigint", a="bigint", b="string"
        ).repartition(5),
        columns(spark, existing, a="bigint", b="string"),
        ["a", "b"],
        "arrival",
        block_rows,
    )
    assert collect_sorted(insertable) == list(insert_sequentially(candidates, existing))


def test_resolving_conflict_chain_materializes_each_accepted_row_once(
    spark, monkeypatch
):
    chain = columns(
        spark,
        [(n, n // 2, (n + 1) // 2) for n in range(30)],
        arrival="bigint",
        a="bigint",
        b="bigint",
    )
    conflicts = chain.selectExpr(
        "*", "arrival + 1 AS last_rival", "0 AS tangle", "arrival div 10 AS block"
    )
    written = []
    materialize = unique_inserts.materialize
    monkeypatch.setattr(
        unique_inserts,
        "materialize",
        lambda df: written.append(materialize(df)) or written[-1],
    )
    accepted = [
        row.arrival
        for df in unique_inserts._resolve_blocks(conflicts, "ab", "arrival")
        for row in df.collect()
    ]
    assert sorted(accepted) == list(range(0, 30, 2))
    assert sum(df.count() for df in written) == len(accepted)
