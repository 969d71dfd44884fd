import os
import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from footfall.llm.packing import DEFAULT_TOKENIZER, TOKEN_ID_DTYPE
from tests.llm.support import prose, table, with_conflicting_columns
from tests.support import sort_rows, collect_sorted

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
CLEAN_TEXTS = [prose(random.Random(i), 120, ("ka", "ul")[i % 2]) for i in range(20)]
PASSAGE = prose(random.Random(99), 16)
# The email address is synthetic test data.
PII_TEXT = f"{prose(random.Random(98), 80)} ann@example.org"


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    rows = [
        (doc_id, text, ("ka", "ul")[doc_id % 2], "web", len(text))
        for doc_id, text in enumerate(CLEAN_TEXTS)
    ]
    dirty_texts = [
        PII_TEXT,
        "12 34",
        "日本語の文章です",
        CLEAN_TEXTS[0],
        f"{CLEAN_TEXTS[1]} ul",
    ]
    dirty_texts.append(f"{prose(random.Random(97), 80)} {PASSAGE}")
    rows += [
        (doc_id, text, None, None, None) for doc_id, text in enumerate(dirty_texts, 20)
    ]
    table(spark, DOCUMENTS_SCHEMA, rows).write.parquet(
        str(corpus_dir / "documents.parquet")
    )
    table(spark, "item_id long, text string", [(1, PASSAGE)]).write.parquet(
        str(corpus_dir / "benchmark.parquet")
    )
    return str(corpus_dir)


def test_packed_sequences_contain_exactly_the_clean_documents_with_pii_redacted(
    spark, data_dir
):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )
    token_ids_by_doc = defaultdict(list)
    for segment in sorted(corpus_pipeline.run(spark, data_dir).collect()):
        token_ids_by_doc[segment.doc_id] += np.frombuffer(
            segment.ids, TOKEN_ID_DTYPE
        ).tolist()
    expected = dict(
        enumerate([*CLEAN_TEXTS, PII_TEXT.replace("ann@example.org", "[EMAIL]")])
    )
    assert {
        doc_id: tokenizer.decode(ids[:-1]) for doc_id, ids in token_ids_by_doc.items()
    } == expected


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("language_id", [3, 3, 4, 5, None]),
        ("near_duplicates", [1, 2, 3, 5]),
        ("decontamination", [1, 2, 3, 3, 4, None]),
        ("personal_data", [1, 2, 3, 3, 4, 5, None]),
        ("packing", [1, 2, 3, 3, 4, 5, None]),
    ],
)
def test_every_stage_handles_edge_case_rows_and_empty_input(
    spark, data_dir, draw, name, kept
):
    texts = [
        (1, None),
        (2, ""),
        (3, CLEAN_TEXTS[0]),
        (3, CLEAN_TEXTS[0]),
        (4, CLEAN_TEXTS[0]),
        (None, CLEAN_TEXTS[1]),
    ]
    texts.append((5, f"{prose(draw, 30_000)} {PASSAGE}"))
    docs_df = table(
        spark, DOCUMENTS_SCHEMA, [(*row, None, None, None) for row in texts]
    )
    stage = dict(corpus_pipeline.STAGES)[name]
    result_df = stage(
        spark,
        with_conflicting_columns(
            docs_df, "score", "component_id", "contaminated", "redacted", "ids"
        ),
        data_dir,
    )
    if name == "packing":
        result_df = result_df.filter("start = 0")
    else:
        assert result_df.dtypes == docs_df.dtypes
    assert collect_sorted(result_df.select("doc_id")) == sort_rows(
        (doc_id,) for doc_id in kept
    )
    assert stage(spark, table(spark, DOCUMENTS_SCHEMA, []), data_dir).collect() == []
