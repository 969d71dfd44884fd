"""Helpers for transformations such as parsing, whose cost comes from per-row computation rather than row count."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode

from footfall.operators.skew import estimate_size_bytes

# Typical size of a Parquet row group, which is the smallest unit that a scan can assign to a task.
_ROW_GROUP_BYTES = 128 * 2**20


def with_column_computed_once(
    df: DataFrame, name: str, expression: Column
) -> DataFrame:
    """Like ``withColumn``, but evaluate an expensive expression only once for downstream filters and columns.

    Spark inlines an expression into every filter that references its column, but ``explode`` acts as an
    optimization barrier.
    """
    return df.withColumn(name, explode(array(expression)))


def is_small(df: DataFrame) -> bool:
    """Return whether ``df`` is small enough that Spark might process it in a single task."""
    return estimate_size_bytes(df) <= _ROW_GROUP_BYTES


def repartition_across_cores(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` into one partition per core. Spark does not coalesce these partitions."""
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, *keys)
