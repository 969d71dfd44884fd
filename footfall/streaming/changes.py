"""Changelog tables for results that late data can retract, so each batch writes only its changes.

An insert has a ``change`` of 1, and a retraction is a copy of the row with -1. The current table
consists of the rows whose net ``change`` is positive.
"""

from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from footfall.schemas import Table
from footfall.sources.store import Update

# Compact a partition to its net changes once this many batches have written to it.
COMPACT_AFTER_WRITES = 32


def current_rows(changelog_df: DataFrame) -> DataFrame:
    """Return the rows that have not been retracted. The changelog may be filtered to a subset of its keys."""
    return _net_changes(changelog_df).drop("change")


def record_changes(
    update: Update, table: Table, before: DataFrame, after: DataFrame
) -> None:
    """Append the diff from the current rows ``before`` to ``after``. Unchanged rows are not written."""
    changes_df = before.withColumn("change", lit(-1)).union(
        after.select(*before.columns, lit(1))
    )
    update.append(table, _net_changes(changes_df))
    write_counts = Counter(
        directory.rpartition("=")[2] for directory in update.folders[table.name]
    )
    if partitions_to_compact := [
        partition
        for partition, count in write_counts.items()
        if count >= COMPACT_AFTER_WRITES
    ]:
        update.replace(
            table,
            _net_changes(update.read(table, partitions_to_compact)),
            partitions_to_compact,
        )


def _net_changes(changelog_df: DataFrame) -> DataFrame:
    return (
        changelog_df.groupBy(*changelog_df.drop("change").columns)
        .agg(F.sum("change").alias("change"))
        .filter("change <> 0")
    )
