import math
from collections import Counter

import pytest

from footfall.llm.backoff import score_with_backoff
from tests.llm.support import table, make_texts_df, with_conflicting_columns, words
from tests.support import assert_same_rows


def split(text: str | None) -> tuple:
    return tuple((text or "").encode().lower().split())


def count(tokens: tuple, order: int) -> Counter:
    """Count all n-grams up to ``order``, storing the total token count under the empty n-gram."""
    ngrams = Counter(
        tokens[i : i + n]
        for n in range(1, order + 1)
        for i in range(len(tokens) - n + 1)
    )
    return ngrams + Counter({(): len(tokens)})


def brute_force_scores(
    docs, training_texts=None, order: int = 3, backoff_factor: float = 0.4
) -> list[tuple]:
    counts, expected = Counter(), []
    for text in (
        [text for _, text in docs] if training_texts is None else training_texts
    ):
        counts.update(count(split(text), order))
    for doc_id, text in docs:
        tokens = split(text)
        held_out = count(tokens, order) if training_texts is None else Counter()
        log_score = n_backoffs = n_unseen = 0
        for end in range(1, len(tokens) + 1):
            ngram = tokens[max(end - order, 0) : end]
            steps = 0
            while ngram and counts[ngram] == held_out[ngram]:
                ngram, steps = ngram[1:], steps + 1
            ngram_count = counts[ngram] - held_out[ngram] if ngram else 1
            log_score += math.log10(
                backoff_factor**steps
                * ngram_count
                / max(counts[ngram[:-1]] - held_out[ngram[:-1]], 1)
            )
            n_backoffs = n_backoffs + steps
            n_unseen = n_unseen + (not ngram)
        expected.append(
            (
                doc_id,
                len(tokens),
                n_unseen,
                n_backoffs,
                float(log_score),
                10 ** (-log_score / len(tokens)) if tokens else None,
            )
        )
    return expected


def test_score_matches_hand_computed_example(spark):
    training_df = table(
        spark, "text string", [("a b c",), ("a b d",), ("c a",), (None,)]
    )
    [row] = score_with_backoff(
        make_texts_df(spark, [(1, "A b c a d z")]), training_df
    ).collect()
    scores = [3 / 8, 2 / 3, 1 / 2, 0.4 * 1 / 2, 0.4**2 * 1 / 8, 0.4**3 * 1 / 8]
    assert row[:4] == (1, 6, 1, 6)
    assert row.log10_score == pytest.approx(math.log10(math.prod(scores)))


@pytest.mark.parametrize("order", [1, 4])
def test_scores_match_brute_force_across_blocks_and_shards(spark, draw, order):
    def make_random_text() -> str:
        return " ".join(
            draw.choices(
                ["the", "of", *words(draw, 4)], [9, 4, 1, 1, 1, 1], k=draw.randrange(50)
            )
        )

    docs = [(doc_id, make_random_text()) for doc_id in range(120)]
    result_df = score_with_backoff(
        make_texts_df(spark, docs), order=order, block_bytes=700, shard_ngrams=100
    )
    assert_same_rows(result_df.collect(), brute_force_scores(docs, order=order))


def test_handles_edge_case_rows_and_long_text(spark, draw):
    docs = [
        (1, None),
        (2, ""),
        (3, "ka"),
        (4, "É é ka ri"),
        (4, "É é ka ri"),
        (None, "ri ka"),
        (5, " \n"),
    ]
    docs.append((6, " ".join(words(draw, 100_000))))
    result_df = score_with_backoff(
        with_conflicting_columns(
            make_texts_df(spark, docs, 8), "block", "n_words", "counts"
        )
    )
    assert_same_rows(result_df.collect(), brute_force_scores(docs))


def test_handles_empty_inputs(spark):
    assert score_with_backoff(make_texts_df(spark, [])).collect() == []
    docs = [(1, "a b")]
    assert_same_rows(
        score_with_backoff(
            make_texts_df(spark, docs), make_texts_df(spark, [])
        ).collect(),
        brute_force_scores(docs, []),
    )
