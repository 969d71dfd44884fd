import re
from collections import defaultdict

import pytest

from footfall.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.support import (
    collect_by_id,
    table,
    make_texts_df,
    with_conflicting_columns,
    words,
)
from tests.support import get_executed_plan


def split(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def brute_force_contamination(docs, benchmark, window: int = 10) -> dict:
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in benchmark:
        tokens = split(text)
        for start in range(max(len(tokens) - window, 0) + 1 if tokens else 0):
            item_ids_by_ngram[tuple(tokens[start : start + window])].add(item_id)
    expected = {}
    ngram_lengths = set(map(len, item_ids_by_ngram))
    for doc_id, text in docs:
        tokens = split(text)
        hit_positions = set()
        item_ids = set()
        for length in ngram_lengths:
            for start in range(len(tokens) - length + 1):
                if matched_ids := item_ids_by_ngram.get(
                    tuple(tokens[start : start + length])
                ):
                    hit_positions.update(range(start, start + length))
                    item_ids |= matched_ids
        expected[doc_id] = (
            len(tokens),
            len(hit_positions),
            sorted(hit_positions),
            sorted(map(str, item_ids - {None})),
            bool(hit_positions),
        )
    return expected


def summarize_contamination(result_df) -> dict:
    return {
        doc_id: (
            row.n_words,
            row.n_hit,
            [i for span in row.spans for i in range(*span)],
            row.item_ids,
            row.contaminated,
        )
        for doc_id, row in collect_by_id(result_df).items()
    }


def items(spark, rows):
    return table(spark, "item_id long, text string", rows)


@pytest.mark.parametrize(("window", "gram"), [(10, 5), (7, 2)])
def test_finds_all_matching_windows_with_small_vocabulary(
    spark, draw, without_broadcasts, window, gram
):
    def make_random_text(length: int) -> str:
        return " ".join(draw.choices(["a", "B", "é"], [8, 3, 1], k=length))

    benchmark = [
        (item_id, make_random_text(length))
        for item_id, length in enumerate([30, 25, 11, 10, 10, 9, 8, 7, 6])
    ]
    benchmark += [(20, "é é b"), (21, "b é b é a"), (22, "a " * 12)]
    docs = [(doc_id, make_random_text(draw.randrange(60))) for doc_id in range(150)]
    actual = summarize_contamination(
        find_contamination(
            make_texts_df(spark, docs), items(spark, benchmark), window, gram
        )
    )
    assert actual == brute_force_contamination(docs, benchmark, window)
    assert 20 < sum(summary[-1] for summary in actual.values()) < 145


def test_handles_edge_case_rows_and_long_text(spark, draw):
    passage = words(draw, 14)
    null_id_text = " ".join(words(draw, 12, "ul"))
    benchmark = [
        (10, " ".join(passage)),
        (10, " ".join(passage)),
        (9, " ".join(passage[:10])),
        (None, null_id_text),
    ]
    benchmark += [(3, None), (4, "..."), (5, "Élan"), (6, "x1 y2")]
    docs = [
        (1, None),
        (2, ""),
        (3, ",\n".join(passage).upper()),
        (4, " ".join(passage[:9] + ["other"] + passage[10:])),
        (5, " ".join(words(draw, 200_000) + passage[4:])),
        (6, "élan ÉLAN_x1-Y2 x1 y2"),
        (7, null_id_text),
        (
            8,
            "".join(
                f"w{character}" for character in [*map(chr, range(200)), "😀", "\u2028"]
            ),
        ),
    ]
    input_df = with_conflicting_columns(
        make_texts_df(spark, [*docs, docs[2], (None, null_id_text)]),
        "hits",
        "passage",
        "n_words",
        "item_id",
    )
    result_df = find_contamination(
        input_df,
        with_conflicting_columns(
            items(spark, benchmark), "doc_id", "length", "fingerprint"
        ),
    )
    actual = summarize_contamination(result_df)
    assert actual == brute_force_contamination(docs, benchmark)
    assert [summary[1] for _, summary in sorted(actual.items())] == [
        0,
        0,
        14,
        0,
        10,
        3,
        12,
        0,
    ]
    assert actual[3][3] == ["10", "9"]
    assert {row.doc_id for row in drop_contaminated(input_df, result_df).collect()} == {
        1,
        2,
        4,
        8,
        None,
    }
    assert not re.search("Python|Arrow|Pandas", get_executed_plan(result_df))


def test_handles_empty_inputs(spark):
    assert (
        find_contamination(
            make_texts_df(spark, []), items(spark, [(1, "a b")])
        ).collect()
        == []
    )
    assert summarize_contamination(
        find_contamination(make_texts_df(spark, [(1, "a b")]), items(spark, []))
    ) == {1: (2, 0, [], [], False)}
