"""Skew-tolerant window functions over groups of any size.

A window sorts each group in a single task, which fails when a crawler or the front page accounts for a third
of all rows. Here hot groups are range-partitioned into slices, windows run per slice, and one summary row
per slice propagates results across slice boundaries. Other groups use a regular window.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    greatest,
    lag,
    lead,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    zeroifnull,
)

from footfall.operators.skew import null_safe_isin, choose_num_partitions
from footfall.sources.scratch import materialize

_SLICE_COLUMN = "_slice"
_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)
_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)

WindowFrame = tuple[int, int] | None


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by a non-null ``key`` and ordered by columns that are unique within a group.

    ``whole`` holds the rows of regular groups, and ``sliced`` holds the rows of hot groups, if any.
    """

    key: str
    order: Sequence[str]
    whole: DataFrame
    sliced: DataFrame | None = None
    slice_count: int = 0
    has_task_per_slice: bool = False

    @classmethod
    def of(
        cls, df: DataFrame, key: str, order: Sequence[str], hot: Sequence
    ) -> "OrderedGroups":
        """Group ``df`` by ``key``, range-partitioning the groups whose keys are listed in ``hot`` into slices."""
        if not hot:
            return cls(key, order, df)
        is_hot = null_safe_isin(key, hot)
        slice_count = choose_num_partitions(df)
        partitioned_df = df.filter(is_hot).repartitionByRange(slice_count, key, *order)
        # Range boundaries are sampled, so materialize the slices before anything depends on them.
        sliced_df = materialize(
            partitioned_df.withColumn(_SLICE_COLUMN, spark_partition_id())
        )
        return cls(key, order, df.filter(~is_hot), sliced_df, slice_count)

    def rows(self) -> DataFrame:
        """Return all rows, including the columns added so far."""
        return self.apply(lambda df: df)

    def apply(self, transform: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Apply a transformation that never combines two groups. Unsliced groups then need no further shuffle."""
        if self.sliced is None:
            return transform(self.whole)
        return transform(self.whole).unionByName(
            transform(self.sliced.drop(_SLICE_COLUMN))
        )

    def with_columns(self, **columns: Column) -> "OrderedGroups":
        """Add columns that depend only on the current row."""
        sliced_df = None if self.sliced is None else self.sliced.withColumns(columns)
        return replace(self, whole=self.whole.withColumns(columns), sliced=sliced_df)

    def with_neighbours(self, *names: str) -> "OrderedGroups":
        """Add ``previous_NAME`` (lag) and ``next_NAME`` (lead) for non-null columns. They are null at group boundaries."""
        sort_key, columns = struct(*self.order), {}
        for name in names:
            columns[f"previous_{name}"] = lag(name), lag(max_by(name, sort_key))
            columns[f"next_{name}"] = lead(name), lead(min_by(name, sort_key))
        return self._with_windows(columns, coalesce)

    def with_running_sum(self, **values: Column) -> "OrderedGroups":
        """Add running sums of non-null values from the group's first row through the current row."""
        sums = {
            name: (F.sum(value), F.sum(F.sum(value))) for name, value in values.items()
        }
        return self._with_windows(
            sums,
            lambda local_sum, preceding_sum: local_sum + zeroifnull(preceding_sum),
            _CUMULATIVE_FRAME,
            _PRECEDING_FRAME,
        )

    def with_running_max(self, **values: Column) -> "OrderedGroups":
        """Add running maxima from the group's first row through the current row."""
        maxima = {
            name: (F.max(value), F.max(F.max(value))) for name, value in values.items()
        }
        return self._with_windows(maxima, greatest, _CUMULATIVE_FRAME, _PRECEDING_FRAME)

    def with_group_sum(self, **values: Column) -> "OrderedGroups":
        """Add sums over the whole group."""
        sums = {
            name: (F.sum(value), F.sum(F.sum(value))) for name, value in values.items()
        }
        return self._with_windows(
            sums, lambda _, group_total: group_total, _UNBOUNDED_FRAME, _UNBOUNDED_FRAME
        )

    def _with_windows(
        self,
        columns: Mapping[str, tuple[Column, Column]],
        merge: Callable[[Column, Column], Column],
        row_frame: WindowFrame = None,
        slice_frame: WindowFrame = None,
    ) -> "OrderedGroups":
        """Add columns defined by a window function over rows and one over slice aggregates, combined by ``merge``."""

        def build_window_columns(*keys: str) -> dict[str, Column]:
            return {
                name: row_expr.over(_build_window_spec(keys, self.order, row_frame))
                for name, (row_expr, _) in columns.items()
            }

        whole_df = self.whole.withColumns(build_window_columns(self.key))
        if self.sliced is None:
            return replace(self, whole=whole_df)

        # One row per slice of a hot group, bounded by the number of shuffle partitions plus the number of hot keys.
        slice_window = _build_window_spec([self.key], [_SLICE_COLUMN], slice_frame)
        summary_df = self.sliced.groupBy(self.key, _SLICE_COLUMN).agg(
            *(
                slice_expr.over(slice_window).alias(f"_carried_{name}")
                for name, (_, slice_expr) in columns.items()
            )
        )
        sliced_df = self.sliced
        if not self.has_task_per_slice:
            # Hash partitioning would put several slices in one partition and leave others empty.
            sliced_df = sliced_df.repartitionById(self.slice_count, _SLICE_COLUMN)
        sliced_df = sliced_df.withColumns(
            build_window_columns(self.key, _SLICE_COLUMN)
        ).join(broadcast(summary_df), [self.key, _SLICE_COLUMN], "left")
        merged_df = sliced_df.withColumns(
            {name: merge(col(name), col(f"_carried_{name}")) for name in columns}
        )
        return replace(
            self,
            whole=whole_df,
            sliced=merged_df.select(*whole_df.columns, _SLICE_COLUMN),
            has_task_per_slice=True,
        )


def _build_window_spec(
    partition_by: Sequence[str], order_by: Sequence[str], frame: WindowFrame
) -> WindowSpec:
    window = Window.partitionBy(*partition_by).orderBy(*order_by)
    return window.rowsBetween(*frame) if frame else window
