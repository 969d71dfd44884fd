"""Stupid-backoff language model scoring (Brants et al., 2007), implemented as a join with sharded count tables.

For each order, texts are exploded into n-grams, which are hash-partitioned into shards. Each shard aggregates its
part of the count table and joins it to the query n-grams. The counts are then shuffled back to their texts, where
each word is scored and the scores are summed per document. No table is pruned, broadcast or collected.

One row per n-gram would shuffle many times the corpus size, so texts are processed in blocks. Each block pre-aggregates
its n-gram counts, which also reduces a hot n-gram to one entry per block, and emits one packed row per shard.
"""

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, monotonically_increasing_id, try_divide

from footfall.llm.batches import (
    chunk_by_bytes,
    flatten_packed_column,
    hash_ngrams,
    hash_words,
    to_list_column,
    lengths_to_offsets,
    to_packed_column,
    find_run_starts,
    split_words,
)
from footfall.llm.frames import stored
from footfall.session import shuffle_partitions

NGRAM_ORDER = 3
BACKOFF_FACTOR = 0.4
BLOCK_BYTES = 6 * 2**20
SHARD_NGRAMS = 2**20

_RUN_SCHEMA = "shard long, block long, ngrams binary, counts binary"
# Nearly all counts are small, so they are encoded as one byte. Counts at or above this value go in ``large_counts``.
_COUNT_OVERFLOW_MARKER = 255
_LOOKUP_SCHEMA = "block long, shard long, counts binary, large_counts binary"
_SCORE_SCHEMA = (
    "doc_id long, n_words long, n_unseen long, n_backoffs long, log10_score double"
)


def score_with_backoff(
    docs: DataFrame,
    train_docs: DataFrame | None = None,
    order: int = NGRAM_ORDER,
    factor: float = BACKOFF_FACTOR,
    block_bytes: int = BLOCK_BYTES,
    shard_ngrams: int = SHARD_NGRAMS,
) -> DataFrame:
    """Score each document (``doc_id``, ``text``) using n-gram counts from the ``text`` column of ``train_docs``.

    Without ``train_docs``, scoring is leave-one-out: each document is scored against all the others. A word's score
    is the count of the longest seen n-gram ending in it divided by the count of that n-gram's context, multiplied by
    ``factor`` for each context word dropped. An unseen word backs off once more, to a count of one. Texts are split
    on ASCII whitespace with A-Z lowercased. N-grams never span documents and are compared by 64-bit hash.

    Returns ``n_words``, ``n_unseen`` (out-of-vocabulary words), ``n_backoffs``, the summed ``log10_score`` and
    ``perplexity``, the inverse of the geometric mean word score. A null or blank text has no words, a score of 0 and
    a null perplexity. Texts are never truncated. Every row is a separate document, including duplicates and rows with
    a null id, so duplicates raise each other's scores. Other columns are ignored, empty input returns no rows, and
    with empty training data every word is unseen. ``block_bytes`` and ``shard_ngrams`` control task size and do not
    affect the result.
    """
    if order < 1 or not 0 < factor <= 1:
        raise ValueError("order must be at least 1, and factor above 0 and at most 1")
    blocks = _build_word_blocks(docs, block_bytes)
    leave_one_out = train_docs is None
    train_blocks = (
        blocks
        if leave_one_out
        else _build_word_blocks(train_docs.withColumn("doc_id", lit(None)), block_bytes)
    )
    n_train_words, n_query_words = (
        df.agg(F.sum("n_words")).first()[0] or 0 for df in (train_blocks, blocks)
    )
    n_shards = max(
        shuffle_partitions(docs.sparkSession),
        math.ceil(max(n_train_words, n_query_words) / shard_ngrams),
    )

    def lookup_counts(n: int) -> DataFrame:
        runs = _explode_ngrams(blocks, n, n_shards)
        if not leave_one_out:
            train_runs = _explode_ngrams(train_blocks, n, n_shards).withColumn(
                "block", lit(None)
            )
            runs = runs.withColumn("counts", lit(None)).unionByName(train_runs)
        return stored(
            runs.groupBy("shard").applyInArrow(_join_with_counts, _LOOKUP_SCHEMA)
        ).withColumn("n", lit(n))

    counts = reduce(DataFrame.union, map(lookup_counts, range(1, order + 1)))
    by_block = blocks.groupBy("block").cogroup(counts.groupBy("block"))
    scores = by_block.applyInArrow(
        lambda block, lookups: _score_block(
            block, lookups, order, factor, n_train_words, leave_one_out
        ),
        _SCORE_SCHEMA,
    )
    return scores.withColumn(
        "perplexity", F.pow(lit(10), -try_divide("log10_score", "n_words"))
    )


def _build_word_blocks(docs: DataFrame, block_bytes: int) -> DataFrame:
    """Materialize one row per ``block`` of texts, with ``words`` as indices into a ``vocabulary`` of word hashes."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunk_by_bytes(batch["text"], block_bytes):
                doc_hashes = [
                    hash_words(split_words(text or ""))
                    for text in batch["text"][chunk].to_pylist()
                ]
                words = pa.array(np.concatenate(doc_hashes)).dictionary_encode()
                yield pa.record_batch(
                    {
                        "doc_ids": to_list_column(
                            batch["doc_id"][chunk], [len(doc_hashes)]
                        ),
                        "lengths": [[len(hashes) for hashes in doc_hashes]],
                        "n_words": [len(words)],
                        "vocabulary": [words.dictionary.to_numpy().tobytes()],
                        "words": [words.indices.to_numpy().tobytes()],
                    }
                )

    texts = docs.select(col("doc_id").cast("long"), col("text").cast("string"))
    schema = "doc_ids array<long>, lengths array<long>, n_words long, vocabulary binary, words binary"
    return stored(
        texts.mapInArrow(encode, schema).withColumn(
            "block", monotonically_increasing_id()
        )
    )


class _WordBlock:
    """A decoded block: the hashed ``words``, each with its ``document`` index and its position in that document."""

    def __init__(self, blocks: pa.RecordBatch | pa.Table, row: int):
        vocabulary = np.frombuffer(blocks["vocabulary"][row].as_py(), np.uint64)
        self.words = vocabulary[np.frombuffer(blocks["words"][row].as_py(), np.int32)]
        self.lengths = blocks["lengths"][row].values.to_numpy()
        self.document = np.repeat(np.arange(len(self.lengths)), self.lengths)
        self._place = (
            np.arange(len(self.words)) - lengths_to_offsets(self.lengths)[self.document]
        )

    def ngrams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of each n-gram's last word, and the n-gram hashes."""
        ends = np.flatnonzero(self._place >= n - 1)
        return ends, hash_ngrams(self.words, n)[ends - (n - 1)]


def _explode_ngrams(blocks: DataFrame, n: int, n_shards: int) -> DataFrame:
    """Return each block's distinct n-grams and their counts, sorted by hash and split into one run per shard."""

    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                ngrams, counts = np.unique(
                    _WordBlock(batch, row).ngrams(n)[1], return_counts=True
                )
                shard_ids = (
                    (ngrams >> np.uint64(32)).astype(np.int64) * n_shards
                ) >> 32
                starts = find_run_starts(shard_ids)
                lengths = np.diff(starts, append=len(shard_ids))
                yield pa.record_batch(
                    {
                        "shard": shard_ids[starts],
                        "block": pa.repeat(batch["block"][row], len(starts)),
                        "ngrams": to_packed_column(ngrams, lengths),
                        "counts": to_packed_column(counts.astype(np.int32), lengths),
                    }
                )

    return blocks.select("block", "lengths", "vocabulary", "words").mapInArrow(
        explode, _RUN_SCHEMA
    )


def _join_with_counts(runs: pa.Table) -> pa.Table:
    """Build the shard's count table from training runs (non-null ``counts``) and look up runs that have a ``block``."""
    ngrams, lengths = flatten_packed_column(runs["ngrams"], np.uint64)
    is_train, is_query = (
        runs[name].is_valid().to_numpy() for name in ("counts", "block")
    )
    keys, key_indices = np.unique(ngrams, return_inverse=True)
    totals = np.zeros(len(keys), np.int64)
    np.add.at(
        totals,
        key_indices[np.repeat(is_train, lengths)],
        flatten_packed_column(runs["counts"], np.int32)[0].astype(np.int64),
    )
    counts = totals[key_indices[np.repeat(is_query, lengths)]]
    lengths = lengths[is_query]
    is_large = counts >= _COUNT_OVERFLOW_MARKER
    small_counts = to_packed_column(
        counts.clip(max=_COUNT_OVERFLOW_MARKER).astype(np.uint8), lengths
    )
    large_counts = to_packed_column(
        counts[is_large],
        np.diff(lengths_to_offsets(is_large)[lengths_to_offsets(lengths)]),
    )
    lookups = runs.select(["block", "shard"]).filter(is_query)
    return lookups.append_column("counts", small_counts).append_column(
        "large_counts", large_counts
    )


def _decode_counts(lookups: pa.Table) -> np.ndarray:
    counts = flatten_packed_column(lookups["counts"], np.uint8)[0].astype(np.int64)
    counts[counts == _COUNT_OVERFLOW_MARKER] = flatten_packed_column(
        lookups["large_counts"], np.int64
    )[0]
    return counts


def _score_block(
    blocks: pa.Table,
    lookups: pa.Table,
    order: int,
    factor: float,
    n_train_words: int,
    leave_one_out: bool,
) -> pa.Table:
    block = _WordBlock(blocks, 0)
    lookups = lookups.sort_by("shard")
    context_counts = np.maximum(n_train_words - leave_one_out * block.lengths, 1)[
        block.document
    ]
    scores = 1 / context_counts
    backoffs = np.zeros(len(block.words), np.int16)
    for n in range(1, order + 1):
        ends, ngrams = block.ngrams(n)
        ngram_indices = np.unique(ngrams, return_inverse=True)[1]
        counts = _decode_counts(lookups.filter(pc.field("n") == n))[ngram_indices]
        if leave_one_out:
            _, pair_indices, in_doc_counts = np.unique(
                block.document[ends] << 32 | ngram_indices,
                return_inverse=True,
                return_counts=True,
            )
            counts -= in_doc_counts[pair_indices]
        is_seen = counts > 0
        scores[ends] = np.where(
            is_seen, counts / np.maximum(context_counts[ends], 1), factor * scores[ends]
        )
        backoffs[ends] = np.where(is_seen, 0, backoffs[ends] + 1)
        if n == 1:
            is_unseen = ~is_seen
        context_counts = np.zeros(len(block.words) + 1, np.int64)
        context_counts[ends + 1] = counts

    def sum_by_document(values: np.ndarray) -> np.ndarray:
        return np.bincount(block.document, values, len(block.lengths)).astype(
            np.float64
        )

    return pa.table(
        {
            "doc_id": blocks["doc_ids"][0].values,
            "n_words": block.lengths,
            "n_unseen": sum_by_document(is_unseen).astype(np.int64),
            "n_backoffs": sum_by_document(backoffs).astype(np.int64),
            "log10_score": sum_by_document(np.log10(scores)),
        }
    )
