"""Top-k, row numbering, id assignment and group shares, without a single-partition sort."""

from collections.abc import Sequence
from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    desc,
    expr,
    lit,
    monotonically_increasing_id,
    percentile_approx,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from footfall.operators.skew import join_dimension
from footfall.sources.scratch import materialize

_MAX_BIGINT = 2**63 - 1


def ranking_order(metric: str, tiebreaker: str) -> list[Column]:
    """Return the sort order for all rankings: ``metric`` descending, then ``tiebreaker`` ascending, nulls last."""
    return [desc(metric), asc_nulls_last(tiebreaker)]


def most_frequent(value_col: str, count_col: str) -> Column:
    """Return an aggregate for the non-null mode of pre-counted values, breaking ties by lowest value."""
    return F.min(when(col(value_col).isNotNull(), struct(-col(count_col), value_col)))[
        value_col
    ]


def top_k(df: DataFrame, metric: str, tiebreaker: str, k: int) -> DataFrame:
    """Return the top ``k`` rows in rank order. Each task keeps only its local top ``k``."""
    return df.orderBy(*ranking_order(metric, tiebreaker)).limit(k)


def top_k_per_group(
    df: DataFrame, group_cols: Sequence[str], metric: str, tiebreaker: str, k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, with their 1-based rank in ``place``.

    Spark pushes the row number filter down as a per-group limit before the shuffle, so a large group
    shuffles only ``k`` rows per task.
    """
    rank = row_number().over(
        Window.partitionBy(*group_cols).orderBy(*ranking_order(metric, tiebreaker))
    )
    return df.withColumn("place", rank).filter(col("place") <= k)


def position_in_partition() -> Column:
    """Return a row's 0-based index within its partition: the low 33 bits of ``monotonically_increasing_id``."""
    return monotonically_increasing_id().bitwiseAND(2**33 - 1)


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str, after: int = 0
) -> DataFrame:
    """Add consecutive row numbers starting at ``after + 1``. ``order_by`` must uniquely order the rows.

    Rows are sorted across partitions and materialized; only the row count of each partition is collected.
    Raises ``OverflowError`` if the last number would overflow a 64-bit integer.
    """
    sorted_df = materialize(
        df.orderBy(*order_by).withColumns(
            {"_slice": spark_partition_id(), output_col: position_in_partition()}
        )
    )
    partition_sizes = dict(sorted_df.groupBy("_slice").count().collect())
    if after + sum(partition_sizes.values()) > _MAX_BIGINT:
        raise OverflowError(
            f"{output_col} has no room for {sum(partition_sizes.values())} more rows after {after}"
        )
    offsets = accumulate(
        (
            partition_sizes.get(index, 0)
            for index in range(max(partition_sizes, default=0))
        ),
        initial=after + 1,
    )
    partition_offset = expr(
        f"array({', '.join(f'{offset}L' for offset in offsets)})[_slice]"
    )
    return sorted_df.withColumn(output_col, partition_offset + col(output_col)).drop(
        "_slice"
    )


def get_max_id(df: DataFrame) -> int:
    """Return the maximum ``id``, or 0 if ``df`` is empty."""
    return df.agg(coalesce(F.max("id"), lit(0))).first()[0]


def assign_ids(df: DataFrame, order_col: str, after: int) -> DataFrame:
    """Add consecutive ids starting at ``after + 1``, ordered by the unique ``order_col``."""
    return number_rows(df, [order_col], "id", after)


def within_id_range(df: DataFrame) -> Column:
    """Return a predicate for the ``id`` range of ``df``. Ids increase over time, so it prunes most files."""
    return col("id").between(*df.agg(F.min("id"), F.max("id")).first())


def split_into_ranges(df: DataFrame, column: str, num_ranges: int) -> list[Column]:
    """Return predicates that split non-null ``column`` values into up to ``num_ranges`` ascending, similar-sized ranges.

    If the table is stored in ``column`` order, as it is for ids, a scan of one range skips the files of the others.
    """
    quantiles = [i / num_ranges for i in range(1, num_ranges + 1)]
    bounds = df.agg(percentile_approx(column, quantiles, 100 * num_ranges)).first()[0]
    if not bounds:
        return []
    above_bounds = [
        lit(True),
        *(col(column) > bound for bound in sorted(set(bounds))[:-1]),
        lit(False),
    ]
    return [
        above_lower & ~above_upper
        for above_lower, above_upper in pairwise(above_bounds)
    ]


def with_group_share(
    df: DataFrame, group_col: str, value_col: str, output_col: str
) -> DataFrame:
    """Add each row's share of its group's ``value_col`` total. Uses a join because a group may not fit in one task."""
    df = materialize(df)
    totals = df.groupBy(group_col).agg(F.sum(value_col).alias("_total"))
    return join_dimension(df, totals, group_col).select(
        *df.columns, (col(value_col) / col("_total")).alias(output_col)
    )
