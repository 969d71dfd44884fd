"""NumPy and Arrow helpers for processing a task's texts in chunks of bounded size."""

import uuid
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHUNK_BYTES = 2**20

# Multipliers from the SplitMix64 finalizer.
_MIX_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_MIX_SECOND = np.uint64(0x94D049BB133111EB)


def with_text_columns(
    docs: DataFrame,
    compute: Callable[[list[str]], Sequence],
    ddl: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the columns declared in ``ddl``. ``compute`` takes a list of full texts and returns them in schema order.

    Only ``text`` is sent to Python, with nulls replaced by empty strings. There is no shuffle, all rows are
    kept, and existing columns with the same names are replaced.
    """
    schema = StructType.fromDDL(ddl)
    fields = list(to_arrow_schema(schema))

    def compute_in_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk in chunk_by_bytes(texts, chunk_bytes):
                columns = compute(texts[chunk].fill_null("").to_pylist())
                arrays = [
                    pa.array(column, field.type)
                    for column, field in zip(columns, fields, strict=True)
                ]
                yield pa.StructArray.from_arrays(arrays, fields=fields)

    # Mark the UDF as nondeterministic, or Spark would evaluate it again for any filter on its result.
    udf = arrow_udf(compute_in_chunks, schema).asNondeterministic()
    result_col = f"result_{uuid.uuid4().hex}"
    computed = docs.withColumn(result_col, udf(col("text").cast("string")))
    return computed.drop(*schema.names).select("*", f"{result_col}.*").drop(result_col)


def chunk_by_bytes(texts: pa.Array, chunk_bytes: int) -> list[slice]:
    """Split rows into consecutive slices of at most ``chunk_bytes`` of text, not counting each slice's first row."""
    chunk_ids = (
        np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64)
        // chunk_bytes
    )
    return [
        slice(start, end)
        for start, end in pairwise([*find_run_starts(chunk_ids).tolist(), len(texts)])
    ]


class CharacterMap:
    """Maps each code point of a text to an integer, calling ``map_char`` once per distinct character and caching it."""

    def __init__(self, map_char: Callable[[str], int]):
        self._rule = map_char
        self._table = np.empty(0, np.int32)

    def __call__(self, text: str) -> np.ndarray:
        code_points = np.frombuffer(text.encode("utf-32-le"), np.int32)
        pad_width = int(code_points.max(initial=0)) + 1 - len(self._table)
        if pad_width > 0:
            self._table = np.pad(self._table, (0, pad_width), constant_values=-1)
        mapped = self._table.take(code_points)
        if mapped.min(initial=0) < 0:
            uncached = np.unique(code_points[mapped < 0])
            self._table[uncached] = [
                self._rule(chr(code_point)) for code_point in uncached
            ]
            mapped = self._table.take(code_points)
        return mapped


def split_words(text: str) -> list[bytes]:
    """Split on ASCII whitespace into UTF-8 encoded words, lowercasing only A-Z."""
    return text.encode().lower().split()


def hash_words(words: Sequence[bytes]) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Mix 64-bit values with the bijective SplitMix64 finalizer."""
    hashes = (hashes ^ (hashes >> np.uint64(30))) * _MIX_FIRST
    hashes = (hashes ^ (hashes >> np.uint64(27))) * _MIX_SECOND
    return hashes ^ (hashes >> np.uint64(31))


def hash_ngrams(word_hashes: np.ndarray, n: int) -> np.ndarray:
    """Return a 64-bit hash of each sliding window of ``n`` word hashes."""
    n_ngrams = max(len(word_hashes) - n + 1, 0)
    hashes = word_hashes[:n_ngrams]
    for offset in range(1, n):
        hashes = mix_hashes(hashes) + word_hashes[offset : offset + n_ngrams]
    return hashes


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order. Sorting is faster than the hash table used by ``np.unique``."""
    sorted_values = np.sort(values, axis=None)
    return sorted_values[find_run_starts(sorted_values)]


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each run of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def lengths_to_offsets(lengths: Sequence[int]) -> np.ndarray:
    """Return the start offsets of consecutive segments with the given lengths, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def to_list_column(values: np.ndarray | pa.Array, lengths: Sequence[int]) -> pa.Array:
    """Build an Arrow list column by splitting ``values`` into lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def flatten_list_column(
    column: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and list lengths of an Arrow list column. Null lists are treated as empty."""
    return (
        pc.list_flatten(column).to_numpy(),
        pc.list_value_length(column).fill_null(0).to_numpy(),
    )


def to_packed_column(values: np.ndarray, lengths: Sequence[int]) -> pa.Array:
    """Like ``to_list_column``, but pack each list into one binary value, which Spark treats as opaque bytes."""
    offsets = pa.array(
        lengths_to_offsets(lengths) * values.itemsize, pa.int32()
    ).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(lengths), [None, offsets, pa.py_buffer(values)]
    )


def flatten_packed_column(
    column: pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and lengths of a column from ``to_packed_column``. Nulls are treated as empty."""
    packed = column.combine_chunks().fill_null(b"")
    buffer = pc.binary_join(
        to_list_column(packed, [len(packed)]), pa.scalar(b"", packed.type)
    )[0].as_buffer()
    return (
        np.frombuffer(buffer, dtype),
        pc.binary_length(packed).to_numpy() // np.dtype(dtype).itemsize,
    )
