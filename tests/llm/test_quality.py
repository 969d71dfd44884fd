import random

import pytest

from footfall.llm.frames import stored
from footfall.llm.quality import fit_quality_model, score_quality, with_quality_signals
from tests.llm.support import (
    collect_by_id,
    prose,
    table,
    make_texts_df,
    with_conflicting_columns,
    words,
)

GOOD, BAD = 1050, 450


def junk(draw, count: int) -> str:
    """Generate low-quality text that is uppercased, full of separators or repetitive."""
    tokens = words(draw, count)
    return draw.choice(
        [
            " ".join(tokens).upper(),
            " >> ".join(tokens),
            " ".join(tokens[:3] * (count // 3)),
        ]
    )


def ids(spark, doc_ids):
    return table(spark, "doc_id long", [(doc_id,) for doc_id in doc_ids])


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(1)
    rows = [
        (doc_id, (prose if doc_id < GOOD else junk)(rng, rng.randrange(30, 300)))
        for doc_id in range(GOOD + BAD)
    ]
    return stored(
        with_quality_signals(
            make_texts_df(spark, [*rows, (None, rows[0][1]), (-1, None)])
        )
    )


@pytest.fixture(scope="module")
def model(spark, corpus):
    trusted_df = with_conflicting_columns(
        ids(spark, [*range(0, GOOD, 3), 0, None, -1, 10**9]), "signals", "is_trusted"
    )
    return fit_quality_model(
        with_conflicting_columns(corpus, "is_trusted", "bin"),
        trusted_df,
        sample_size=1000,
    )


def test_learns_prior_and_separates_classes_without_negative_labels(corpus, model):
    assert model.prior == pytest.approx(GOOD / (GOOD + BAD), abs=0.05)
    scores = collect_by_id(score_quality(corpus, model))
    unlabeled_good_ids = [doc_id for doc_id in range(GOOD) if doc_id % 3]
    assert sum(
        scores[doc_id].score >= 0.5 for doc_id in unlabeled_good_ids
    ) > 0.95 * len(unlabeled_good_ids)
    assert (
        sum(scores[doc_id].score < 0.5 for doc_id in range(GOOD, GOOD + BAD))
        > 0.95 * BAD
    )


def test_scores_edge_case_rows_and_very_long_text(spark, model, draw):
    good_text = prose(draw, 200)
    rows = [(1, None), (2, ""), (3, " \n"), (None, good_text), (None, good_text)]
    rows += [(4, f"{good_text} {'BUY >> ' * 200_000}"), (5, "😀")]
    input_df = with_conflicting_columns(
        make_texts_df(spark, rows, 1), "signals", "score"
    )
    scores = [
        row.score
        for row in score_quality(with_quality_signals(input_df), model).collect()
    ]
    assert scores[:3] == [0, 0, 0]
    assert scores[3] == scores[4] > 0.5 > scores[5]
    assert all(0 <= score <= 1 for score in scores)


def test_handles_empty_input(spark, corpus, model):
    empty_df = with_quality_signals(make_texts_df(spark, []))
    assert score_quality(empty_df, model).collect() == []
    assert fit_quality_model(empty_df, ids(spark, [1])).prior == 0.5
    prior_only_model = fit_quality_model(corpus, ids(spark, []), prior=0.8)
    assert score_quality(
        corpus.filter("doc_id = 1"), prior_only_model
    ).first().score == pytest.approx(0.8)
