"""Pack documents into training sequences by concatenating their tokens and splitting at fixed intervals.

The first pass tokenises each document and records its partition and its token offset within that partition. Prefix
sums of the partition totals convert this to a global offset, which the second pass uses to split the token stream
into sequences. Tokens are never shuffled, and only one count per partition is collected to the driver.
"""

import json
import os
from collections.abc import Iterator
from pathlib import Path
from string import ascii_letters, digits, punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    explode,
    expr,
    greatest,
    least,
    lit,
    rpad,
    sort_array,
    struct,
    substring,
    transform,
)
from tokenizers import Tokenizer

from footfall.llm.batches import (
    chunk_by_bytes,
    flatten_list_column,
    to_list_column,
    lengths_to_offsets,
    to_packed_column,
)
from footfall.llm.frames import stored

SEQUENCE_TOKENS = 1024
SEPARATOR_ID = 0
DEFAULT_TOKENIZER = "byte_bpe_50k.json"
# Token ids are stored in binary columns as little-endian unsigned 32-bit integers.
TOKEN_ID_DTYPE = np.dtype("<u4")

_CHUNK_BYTES = 6 * 2**20
_ENCODE_BATCH_BYTES = 2**16
_WORDS_PER_PART = 64
_REMEMBERED_WORDS = 2**20

_SPACE, _LINE_BREAK, _LEAD, _VISIBLE, _LETTER, _MARK = range(1, 7)
_BYTE_KINDS = {
    _SPACE: b" ",
    _LINE_BREAK: b"\n",
    # UTF-8 lead bytes for U+00C0 to U+07FF. This range contains no whitespace characters.
    _LEAD: bytes(range(0xC3, 0xE0)),
    _VISIBLE: digits.encode(),
    _LETTER: ascii_letters.encode(),
    _MARK: punctuation.encode(),
}


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    sequence_tokens: int = SEQUENCE_TOKENS,
    separator_id: int = SEPARATOR_ID,
) -> DataFrame:
    """Tokenise documents (``doc_id``, ``text``), append ``separator_id`` to each, and pack them into sequences.

    Returns one row per document piece: its ``start`` in the document, its ``length``, its ``ids`` as
    ``TOKEN_ID_DTYPE`` bytes, the document's total ``doc_tokens``, and its ``sequence_id`` and ``offset``. Every
    sequence except the last is full. Documents are packed in read order. Materialising the tokenised rows fixes
    that order, so executor loss cannot change the offsets.

    ``tokenizer_path`` is a ``tokenizers`` byte-level BPE file on the driver, and defaults to ``DEFAULT_TOKENIZER``
    in ``$TOKENIZER_DIR``. A null or empty text produces only the separator, and a long text spans multiple
    sequences. Every row is packed, including duplicates and rows with a null id. Other columns are ignored, and
    empty input produces no rows.
    """
    if sequence_tokens < 1:
        raise ValueError("sequence_tokens must be at least 1")
    tokenizer_json = _read_tokenizer_definition(
        tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Each task has one core, so per-task thread pools would only cause CPU contention.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encoder = CachingWordEncoder(tokenizer_json)
        partition_id = TaskContext.get().partitionId()
        tokens_before = 0
        for batch in batches:
            for chunk in chunk_by_bytes(batch["text"], _CHUNK_BYTES):
                ids, offsets = encoder.encode(
                    batch["text"][chunk].fill_null(""), separator_id
                )
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][chunk],
                        "partition": np.full(len(offsets) - 1, partition_id),
                        "tokens_before": tokens_before + offsets[:-1],
                        "doc_tokens": np.diff(offsets),
                        "ids": to_packed_column(ids, np.diff(offsets)),
                    }
                )
                tokens_before += len(ids)
                # Arrow would otherwise retain memory from freed hash tables, even while the worker is idle after the task.
                pa.default_memory_pool().release_unused()

    texts = docs.select(col("doc_id").cast("long"), col("text").cast("string"))
    tokenized = stored(
        texts.mapInArrow(
            tokenize,
            "doc_id long, partition long, tokens_before long, doc_tokens long, ids binary",
        )
    )
    partition_totals = dict(tokenized.groupBy("partition").sum("doc_tokens").collect())
    partition_starts = lengths_to_offsets(
        [
            partition_totals.get(partition_id, 0)
            for partition_id in range(max(partition_totals, default=0))
        ]
    )
    partition_start = expr(
        f"array({', '.join(f'{start}L' for start in partition_starts)})[partition]"
    )
    return _split_at_sequence_boundaries(
        tokenized.withColumn("position", partition_start + col("tokens_before")),
        sequence_tokens,
    )


def assemble_sequences(
    pieces: DataFrame, sequence_tokens: int = SEQUENCE_TOKENS, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with its padded ``ids``, ``n_tokens`` before padding, and piece ``boundaries``."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "length", "doc_id", "start", "ids"))
    )
    sequences = pieces.groupBy("sequence_id").agg(
        sorted_pieces.alias("pieces"), F.sum("length").alias("n_tokens")
    )
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    padded_ids = rpad(
        ids,
        sequence_tokens * TOKEN_ID_DTYPE.itemsize,
        lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes()),
    )
    boundaries = transform("pieces", lambda piece: piece.dropFields("ids"))
    return sequences.select(
        "sequence_id",
        padded_ids.alias("ids"),
        "n_tokens",
        boundaries.alias("boundaries"),
    )


def _split_at_sequence_boundaries(tokenized: DataFrame, size: int) -> DataFrame:
    sequence_ids = expr(
        f"sequence(position div {size}, (position + doc_tokens - 1) div {size})"
    )
    sequence_start = col("sequence_id") * size - col("position")
    start = greatest(sequence_start, lit(0))
    length = least(sequence_start + size, col("doc_tokens")) - start
    ids = substring(
        "ids",
        (start * TOKEN_ID_DTYPE.itemsize + 1).cast("int"),
        (length * TOKEN_ID_DTYPE.itemsize).cast("int"),
    )
    return tokenized.withColumn("sequence_id", explode(sequence_ids)).select(
        "doc_id",
        start.alias("start"),
        length.alias("length"),
        ids.alias("ids"),
        "doc_tokens",
        "sequence_id",
        (start - sequence_start).alias("offset"),
    )


class CachingWordEncoder:
    """Byte-level BPE encoder that caches token ids per word and calls the tokenizer only on cache misses.

    Byte-level BPE never merges across word boundaries, so texts can safely be split there. Most words are cache
    hits, and the tokenizer receives small chunks regardless of text length.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]
        self._byte_kinds = np.zeros(256, np.uint8)
        for kind, characters in _BYTE_KINDS.items():
            self._byte_kinds[list(characters)] = kind
        for token_id, token in self._tokenizer.get_added_tokens_decoder().items():
            self._token_bytes[token_id] = len(token.content.encode())
            # Special tokens must not be split at the punctuation they contain.
            self._byte_kinds[
                [ord(char) for char in token.content if char in punctuation]
            ] = _VISIBLE
        self._forget()

    def encode(
        self, texts: pa.Array, separator_id: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with a separator after each text, and the offsets of the texts."""
        raw_texts = texts.cast(pa.binary()).to_pylist()
        data = np.frombuffer(b"".join(raw_texts), np.uint8)
        text_offsets = lengths_to_offsets([len(text) for text in raw_texts])
        is_split_point = _find_safe_split_points(self._byte_kinds[data])
        is_split_point[text_offsets] = True
        word_offsets = np.flatnonzero(is_split_point)
        ids, lengths = flatten_list_column(
            self._ids_of(to_packed_column(data, np.diff(word_offsets)))
        )
        token_offsets = lengths_to_offsets(lengths)[
            word_offsets.searchsorted(text_offsets)
        ]
        return np.insert(
            ids, token_offsets[1:], separator_id
        ), token_offsets + np.arange(len(token_offsets))

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.binary()), pa.array(
            [], pa.list_(pa.uint32())
        )

    def _ids_of(self, words: pa.Array) -> pa.Array:
        if len(self._words) > _REMEMBERED_WORDS:
            self._forget()
        num_cached = len(self._words)
        dict_encoded = pa.concat_arrays([self._words, words]).dictionary_encode()
        self._words, new_words = (
            dict_encoded.dictionary,
            dict_encoded.dictionary[num_cached:],
        )
        new_ids = (
            self._encode_words(new_words[chunk])
            for chunk in chunk_by_bytes(new_words, _ENCODE_BATCH_BYTES)
        )
        self._ids = pa.concat_arrays([self._ids, *new_ids])
        return self._ids.take(dict_encoded.indices[num_cached:])

    def _encode_words(self, words: pa.Array) -> pa.Array:
        texts = words.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
        chunks = [
            texts[start : start + _WORDS_PER_PART]
            for start in range(0, len(texts), _WORDS_PER_PART)
        ]
        encodings = self._tokenizer.encode_batch_fast(
            chunks, is_pretokenized=True, add_special_tokens=False
        )
        ids = np.concatenate(
            [np.array(encoding.ids, TOKEN_ID_DTYPE) for encoding in encodings]
        )
        token_offsets = lengths_to_offsets(self._token_bytes[ids]).searchsorted(
            lengths_to_offsets(pc.binary_length(words).to_numpy())
        )
        return to_list_column(ids, np.diff(token_offsets))


def _find_safe_split_points(byte_kinds: np.ndarray) -> np.ndarray:
    """Return a mask over all byte boundaries, including both ends, marking splits guaranteed to preserve token ids.

    A split is safe between a visible character and whitespace, between a letter and punctuation, and after a single
    line break between visible characters.
    """
    is_visible = byte_kinds >= _VISIBLE
    is_visible[1:] |= byte_kinds[:-1] == _LEAD
    is_split_point = np.zeros(len(byte_kinds) + 1, bool)
    is_split_point[1:-1] = is_visible[:-1] & (
        (byte_kinds[1:] == _SPACE) | (byte_kinds[1:] == _LINE_BREAK)
    )
    is_split_point[1:-1] |= (byte_kinds[:-1] == _LETTER) & (byte_kinds[1:] == _MARK)
    is_split_point[2:-1] |= (
        is_visible[:-2] & (byte_kinds[1:-1] == _LINE_BREAK) & (byte_kinds[2:] >= _LEAD)
    )
    return is_split_point


def _read_tokenizer_definition(path: str) -> str:
    tokenizer_json = Path(path).read_text(encoding="utf-8")
    config = json.loads(tokenizer_json)
    pre_tokenizer = config.get("pre_tokenizer") or {}
    splits_words = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    alters_text = pre_tokenizer.get("add_prefix_space") or any(
        map(config.get, ("normalizer", "truncation", "padding"))
    )
    has_context_sensitive_tokens = any(
        token["lstrip"]
        or token["rstrip"]
        or token["single_word"]
        or token["content"].split() != [token["content"]]
        for token in config["added_tokens"]
    )
    if not splits_words or alters_text or has_context_sensitive_tokens:
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    return tokenizer_json
