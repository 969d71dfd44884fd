"""``INSERT IGNORE`` with multiple unique keys, matching the result of row-by-row inserts.

A skipped row reserves none of its keys, so whether a row is inserted can depend on a chain of earlier rows:
if B conflicts with A on id, B's URL stays available for C. Deduplicating on each key would wrongly skip C.
"""

from collections.abc import Iterator, Sequence
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_max, coalesce, col, explode, expr, lit

from footfall.operators.graphs import connected_components
from footfall.operators.ordered import OrderedGroups
from footfall.operators.skew import find_hot_keys, join_dimension
from footfall.sources.scratch import materialize

BLOCK_ROWS = 1_000_000


def drop_key_conflicts(
    candidates: DataFrame, existing: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Drop the candidates that match ``existing`` on any key. Each key must be unique in ``existing``."""
    return reduce(
        lambda df, key: join_dimension(df, existing.select(key), key, "left_anti"),
        keys,
        candidates,
    )


def select_insertable_rows(
    candidates: DataFrame,
    existing: DataFrame,
    keys: Sequence[str],
    arrival: str,
    block_size: int = BLOCK_ROWS,
) -> DataFrame:
    """Return the candidates that would be inserted in order of the unique ``arrival`` column. Keys must not be null.

    Candidates that are the earliest on all of their keys are accepted first, which resolves hot keys and
    nearly all other rows. The rest form conflict groups: connected components of rows that share a key.
    These groups are resolved in parallel, ``block_size`` rows per group at a time.
    """
    pending = materialize(
        drop_key_conflicts(candidates.select(arrival, *keys), existing, keys)
    )
    earliest = materialize(_select_earliest_on_all_keys(pending, keys, arrival))
    conflicts = _partition_conflict_groups(
        materialize(drop_key_conflicts(pending, earliest, keys)),
        keys,
        arrival,
        block_size,
    )
    accepted = [
        df.select(arrival)
        for df in (earliest, *_resolve_blocks(conflicts, keys, arrival))
    ]
    return candidates.join(reduce(DataFrame.union, accepted), arrival, "left_semi")


def _select_earliest_on_all_keys(
    pending: DataFrame, keys: Sequence[str], arrival: str
) -> DataFrame:
    earliest_per_key = [
        pending.groupBy(key).agg(F.min(arrival).alias(arrival)).select(arrival)
        for key in keys
    ]
    return reduce(
        lambda df, earliest: df.join(earliest, arrival, "left_semi"),
        earliest_per_key,
        pending,
    )


def _partition_conflict_groups(
    pending: DataFrame, keys: Sequence[str], arrival: str, block_size: int
) -> DataFrame:
    """Materialize the rows, partitioned by their ``block`` number within their conflict group (``tangle``).

    ``last_rival`` holds the latest arrival among the rows that share a key with each row.
    """
    with_bounds = pending
    for key in keys:
        arrival_bounds = pending.groupBy(key).agg(
            F.min(arrival).alias(f"first_{key}"), F.max(arrival).alias(f"last_{key}")
        )
        with_bounds = join_dimension(
            with_bounds, arrival_bounds, key, keys_from=pending
        )
    with_bounds = materialize(with_bounds)
    conflict_edges = with_bounds.select(
        arrival, explode(array(*(f"first_{key}" for key in keys)))
    )
    components = connected_components(conflict_edges.toDF("src", "dst")).toDF(
        arrival, "tangle"
    )
    last_conflict = array_max(array(*(f"last_{key}" for key in keys))).alias(
        "last_rival"
    )
    pending = with_bounds.select(*pending.columns, last_conflict).join(
        components, arrival, "left"
    )
    pending = materialize(pending.withColumn("tangle", coalesce("tangle", arrival)))
    conflict_groups = OrderedGroups.of(
        pending, "tangle", [arrival], find_hot_keys(pending, "tangle")
    )
    blocks = conflict_groups.with_running_sum(turn=lit(1)).with_columns(
        block=expr(f"(turn - 1) div {block_size}")
    )
    return materialize(blocks.rows(), divided_by="block")


def _resolve_blocks(
    conflicts: DataFrame, keys: Sequence[str], arrival: str
) -> Iterator[DataFrame]:
    """Yield each block's accepted rows. A pass reads only its block and the accepted rows that can still conflict."""
    last_block = conflicts.agg(F.max("block")).first()[0]
    prior_accepted = conflicts.limit(0)
    for block in range(0 if last_block is None else last_block + 1):
        candidates = conflicts.where(col("block") == block)
        if block:
            block_starts = candidates.groupBy("tangle").agg(
                F.min(arrival).alias("start")
            )
            prior_accepted = materialize(
                join_dimension(prior_accepted, block_starts, "tangle")
                .where("last_rival >= start")
                .drop("start")
            )
            candidates = drop_key_conflicts(candidates, prior_accepted, keys)
        accepted = materialize(_resolve_conflict_groups(candidates, keys, arrival))
        prior_accepted = prior_accepted.unionByName(accepted)
        yield accepted


def _resolve_conflict_groups(
    candidates: DataFrame, keys: Sequence[str], arrival: str
) -> DataFrame:
    def deduplicate_in_order(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current_group_id, used_keys = None, set()
        for batch in batches:
            accepted_positions = []
            for position, (group_id, *values) in enumerate(
                batch[["tangle", *keys]].itertuples(index=False)
            ):
                if group_id != current_group_id:
                    current_group_id, used_keys = group_id, set()
                if used_keys.isdisjoint(zip(keys, values)):
                    used_keys.update(zip(keys, values))
                    accepted_positions.append(position)
            yield batch.iloc[accepted_positions]

    sorted_df = candidates.repartition("tangle").sortWithinPartitions("tangle", arrival)
    return sorted_df.mapInPandas(deduplicate_in_order, candidates.schema)
