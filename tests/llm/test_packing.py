import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from footfall.llm import packing
from footfall.llm.packing import (
    DEFAULT_TOKENIZER,
    TOKEN_ID_DTYPE,
    CachingWordEncoder,
    assemble_sequences,
    pack_documents,
)
from tests.llm.support import prose, make_texts_df, with_conflicting_columns

EDGE_CASE_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    " ",
    "\u0085",
    " ",
    "\x1c",
    "\x00",
    "'s",
    "'",
    "<|endoftext|>",
    "<|",
]
EDGE_CASE_FRAGMENTS += ["the", "É", "ß", "ж", "日本", "😀", "é", "12", ".", "!!"]


@pytest.fixture(scope="module")
def definition():
    return (Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_TOKENIZER).read_text(
        encoding="utf-8"
    )


@pytest.fixture(scope="module")
def encode(definition):
    tokenizer = Tokenizer.from_str(definition)
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


@pytest.fixture(scope="module")
def encoder(definition):
    return CachingWordEncoder(definition)


def decode_token_ids(row) -> list[int]:
    return np.frombuffer(row.ids, TOKEN_ID_DTYPE).tolist()


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(
            st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3), max_size=25
        ).map("".join),
        max_size=5,
    )
)
def test_word_encoder_matches_reference_tokenizer(encoder, encode, samples):
    ids, offsets = encoder.encode(pa.array(samples, pa.string()), 0)
    assert [
        sample_ids.tolist() for sample_ids in np.split(ids, offsets[1:])[:-1]
    ] == list(map(encode, samples))


def test_cache_eviction_does_not_change_token_ids(encoder, encode, draw, monkeypatch):
    monkeypatch.setattr(packing, "_REMEMBERED_WORDS", 10)
    for text in (prose(draw, 50) for _ in range(3)):
        assert encoder.encode(pa.array([text]), 0)[0].tolist() == encode(text)


def test_packing_fills_sequences_and_round_trips_documents(spark, encode, draw):
    rows = [(doc_id, prose(draw, draw.randrange(1, 90), "ul")) for doc_id in range(60)]
    rows += [(60, None), (61, ""), (62, prose(draw, 100_000)), (None, "no id"), rows[0]]
    chunks_df = pack_documents(
        with_conflicting_columns(
            make_texts_df(spark, rows, 4), "ids", "position", "start"
        ),
        sequence_tokens=128,
    )
    chunks = sorted(
        chunks_df.collect(), key=lambda chunk: (chunk.sequence_id, chunk.offset)
    )
    position, documents = 0, []
    for chunk in chunks:
        assert (chunk.sequence_id, chunk.offset) == divmod(position, 128)
        assert 0 < chunk.length == len(decode_token_ids(chunk)) <= 128 - chunk.offset
        position += chunk.length
        if chunk.start == 0:
            documents.append((chunk.doc_id, chunk.doc_tokens, []))
        assert chunk.start == len(documents[-1][2])
        documents[-1][2].extend(decode_token_ids(chunk))
    assert documents == [
        (doc_id, len(ids), ids)
        for doc_id, ids in ((row_id, encode(text)) for row_id, text in rows)
    ]

    sequences = sorted(assemble_sequences(chunks_df, 128, pad_id=7).collect())
    all_tokens = [token for *_, ids in documents for token in ids]
    assert [
        token for row in sequences for token in decode_token_ids(row)
    ] == all_tokens + [7] * (-len(all_tokens) % 128)
    assert [boundary.length for row in sequences for boundary in row.boundaries] == [
        chunk.length for chunk in chunks
    ]


def test_handles_empty_input(spark):
    assert pack_documents(make_texts_df(spark, [])).collect() == []


def test_rejects_tokenizer_that_modifies_text(spark):
    with pytest.raises(ValueError, match="byte-level"):
        pack_documents(
            make_texts_df(spark, []),
            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"),
        )
