"""Hot key detection and skew-aware joins."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    count,
    desc,
    expr,
    grouping,
    lit,
    pmod,
    xxhash64,
)

from footfall.session import shuffle_partitions

# Minimum row count for a key to be treated as hot.
HOT_KEY_CONF_KEY = "spark.footfall.hotKeyMinRows"
DEFAULT_HOT_KEY_ROWS = 10_000
# Splitting a key costs extra passes, so it only pays off if the key causes a straggler or is very large.
_STRAGGLER_SHARE = 1 / 16
_LARGE_KEY_ROWS = 1_000_000
_SAMPLED_ROWS_PER_HOT_KEY = 50
_MIN_BYTES_PER_TASK = 8 * 2**20
_BLOOM_FILTER_WORDS = 2**21


def find_hot_keys(df: DataFrame, key: str) -> list:
    """Return the values of ``key``, including null, that are skewed enough to split across tasks.

    Each hot key has at least one shuffle partition's share of the rows, so the partition count bounds
    their number. Counts are estimated from a sample, which only affects how work is distributed: callers
    produce the same result regardless of which keys are treated as hot.
    """
    spark = df.sparkSession
    num_partitions = shuffle_partitions(spark)
    min_rows = int(spark.conf.get(HOT_KEY_CONF_KEY, str(DEFAULT_HOT_KEY_ROWS)))
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / min_rows)
    sample = df.select(key).sample(fraction=fraction, seed=0)
    counts = sample.rollup(key).agg(
        (count("*") / fraction).alias("_rows"), grouping(key).alias("_is_total")
    )
    top_counts = counts.orderBy(desc("_is_total"), desc("_rows")).take(
        num_partitions + 1
    )
    total_rows = top_counts[0]["_rows"] if top_counts else 0
    threshold = max(
        min_rows,
        total_rows / num_partitions,
        min(total_rows * _STRAGGLER_SHARE, _LARGE_KEY_ROWS),
    )
    return [row[key] for row in top_counts[1:] if row["_rows"] >= threshold]


def null_safe_isin(key: str, values: Sequence) -> Column:
    """Like ``isin``, but null matches null and the result is never null."""
    in_values = col(key).isin([value for value in values if value is not None])
    return (
        col(key).isNull() | in_values
        if None in values
        else col(key).isNotNull() & in_values
    )


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for ``df``, which is derived from the input file sizes."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def choose_num_partitions(df: DataFrame) -> int:
    """Return the shuffle partition count, reduced for a small ``df``, for shuffles that Spark cannot coalesce."""
    spark = df.sparkSession
    max_tasks = max(
        spark.sparkContext.defaultParallelism,
        estimate_size_bytes(df) // _MIN_BYTES_PER_TASK,
    )
    return min(shuffle_partitions(spark), max_tasks)


def fits_broadcast(df: DataFrame) -> bool:
    """Whether ``rows`` is within the session's ``spark.sql.autoBroadcastJoinThreshold``."""
    return (
        estimate_size_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def join_dimension(
    df: DataFrame,
    dimension: DataFrame,
    key: str,
    how: str = "left",
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to a ``dimension`` that has at most one row per ``key``.

    ``how`` is ``left``, ``inner``, ``left_semi`` or ``left_anti``. A dimension within the broadcast threshold
    is broadcast. A larger one uses a shuffle join, except for hot keys: their few dimension rows are
    broadcast, so the skewed rows of ``df`` are never shuffled. If ``df`` is expensive to compute, pass the
    source table of its join keys as ``keys_from`` to detect hot keys there instead.
    """
    if fits_broadcast(dimension):
        return df.join(broadcast(dimension), key, how)
    hot_keys = find_hot_keys(df if keys_from is None else keys_from, key)
    if not hot_keys:
        return df.join(dimension, key, how)
    is_hot = null_safe_isin(key, hot_keys)
    hot_joined = df.filter(is_hot).join(broadcast(dimension.filter(is_hot)), key, how)
    return df.filter(~is_hot).join(dimension, key, how).unionByName(hot_joined)


def bloom_filter_semi_join(
    df: DataFrame, keys_df: DataFrame, key: str, num_words: int = _BLOOM_FILTER_WORDS
) -> DataFrame:
    """Semi-join ``df`` to ``keys_df`` without shuffling ``df``. A false-positive key keeps all of its rows.

    The keys are broadcast as a Bloom filter with two bits per key in one of ``num_words`` 64-bit words.
    This bounds the broadcast size regardless of the key count, and only non-zero words are sent.
    """
    word_index = pmod(xxhash64(key), lit(num_words))
    bitmask = expr(
        f"shiftleft(1L, hash({key})) | shiftleft(1L, shiftright(hash({key}), 6))"
    )
    bloom_filter = keys_df.groupBy(word_index.alias("_word")).agg(
        bit_or(bitmask).alias("_bits")
    )
    might_contain = (col("_word") == word_index) & (
        col("_bits").bitwiseAND(bitmask) == bitmask
    )
    return df.join(broadcast(bloom_filter), might_contain, "left_semi")
