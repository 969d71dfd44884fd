"""Shared DataFrame utilities for materialization, size-checked broadcast joins and bounded sampling."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    crc32,
    length,
    lit,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from footfall.session import configured
from footfall.sources.scratch import materialize

# Broadcast threshold in uncompressed bytes. Larger inputs use a shuffle join.
BROADCAST_BYTES = 32 * 2**20
_ROW_BYTES = 32

# A single row can be several megabytes. Small row groups, size-checked after every row, bound writer and reader memory.
_WIDE_ROW_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.block.size": str(8 * 2**20),
    "parquet.page.size.row.check.min": "1",
}
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` to shared scratch storage, clean up its upstream shuffle files, and read it back."""
    with configured(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(df, _WIDE_ROW_WRITE_OPTIONS)


def prepare_join_side(df: DataFrame, payload_bytes: Column | int = 0) -> DataFrame:
    """Materialize one side of a join and add a broadcast hint if its size is at most ``BROADCAST_BYTES``.

    ``payload_bytes`` is the size of each row beyond a fixed allowance for a few numeric columns.
    """
    df = stored(df)
    size_bytes = (
        df.agg(F.sum(lit(_ROW_BYTES).cast("long") + payload_bytes)).first()[0] or 0
    )
    return broadcast(df) if size_bytes <= BROADCAST_BYTES else df


def select_texts_with_id(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, dropping rows with a null ID and replacing null text with an empty string."""
    texts = docs.select(
        col("doc_id").cast("long"),
        coalesce(col("text").cast("string"), lit("")).alias("text"),
    )
    return texts.filter(col("doc_id").isNotNull())


def deduplicate_by_doc_id(docs: DataFrame) -> DataFrame:
    """Keep the row with the longest text for each non-null ``doc_id``. Only rows with duplicate IDs are shuffled."""
    docs = docs.filter(col("doc_id").isNotNull())
    duplicate_ids = prepare_join_side(
        docs.groupBy("doc_id").count().filter("count > 1").select("doc_id")
    )
    longest = F.max(struct(length("text"), struct(*docs.columns).alias("row"))).alias(
        "longest"
    )
    deduplicated = (
        docs.join(duplicate_ids, "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(longest)
        .select("longest.row.*")
    )
    return docs.join(duplicate_ids, "doc_id", "left_anti").unionByName(deduplicated)


def bounded_sample(df: DataFrame, key: str, size: int) -> DataFrame:
    """Sample at most ``size`` rows by the hash of ``key``, so the result is deterministic across reruns and retries.

    Rows are prefiltered to about twice ``size``, so the final sort does not grow with the number of tasks.
    """
    key_hash = shiftrightunsigned(xxhash64(key), 1)
    fraction = (2 * size + 100) / max(df.count(), 1)
    return df.filter(key_hash <= fraction * 2.0**63).orderBy(key_hash, key).limit(size)


def is_held_out(folds: int = 5) -> Column:
    """Return whether ``doc_id`` hashes to the holdout fold (one of ``folds``), which models must not train on."""
    return crc32(col("doc_id").cast("string")) % folds == 0
