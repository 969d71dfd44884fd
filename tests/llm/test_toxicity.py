import random

import numpy as np
import pytest

from footfall.llm import queries, toxicity
from footfall.llm.convnet import ConvolutionalClassifier
from footfall.llm.frames import is_held_out
from footfall.llm.toxicity import (
    calibrate_thresholds,
    fit_toxicity_model,
    flag_toxic,
    score_toxicity,
)
from tests.llm.support import (
    SYLLABLES,
    collect_by_id,
    table,
    make_texts_df,
    with_conflicting_columns,
    words,
)

# Nonsense words used in place of real insults.
INSULTS = ["grobnik", "snarfle", "дурбак", "blorfhead"]
LABELS_SCHEMA = "doc_id long, toxic int"


def make_comment(rng, is_toxic: bool, length: int = 80) -> str:
    tokens = words(rng, length, rng.choice(list(SYLLABLES)))
    if is_toxic:
        tokens.insert(rng.randrange(length), rng.choice(INSULTS))
    return " ".join(tokens)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    docs = [(doc_id, make_comment(rng, doc_id % 4 == 0)) for doc_id in range(600)] + [
        (600, None),
        (None, "ka"),
    ]
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(600)] + [
        (600, 0),
        (0, 0),
        (1, None),
        (None, 1),
    ]
    input_df = with_conflicting_columns(make_texts_df(spark, docs), "toxic", "filled")
    return fit_toxicity_model(
        input_df,
        with_conflicting_columns(table(spark, LABELS_SCHEMA, labels), "text"),
        texts_per_class=300,
    )


def test_classifies_held_out_comments(spark, model, draw):
    scores = collect_by_id(
        score_toxicity(
            make_texts_df(
                spark, [(n, make_comment(draw, n % 2 == 0, 300)) for n in range(200)]
            ),
            model,
        )
    )
    assert (
        sum((row.score >= 0.5) == (doc_id % 2 == 0) for doc_id, row in scores.items())
        >= 198
    )


def test_training_sample_respects_size_limits_without_truncating_texts(
    spark, monkeypatch
):
    monkeypatch.setattr(
        toxicity,
        "ConvolutionalClassifier",
        lambda sample, labels: dict(zip(sample, labels)),
    )
    docs = [
        (doc_id, f"{doc_id:02}" * (5 if doc_id < 20 else 6)) for doc_id in range(40)
    ]
    labels_df = table(
        spark, LABELS_SCHEMA, [(doc_id, doc_id % 2) for doc_id in range(40)]
    )
    sample = fit_toxicity_model(
        make_texts_df(spark, docs), labels_df, bytes_per_class=35, bytes_per_text=10
    )
    assert sorted(sample.values()) == [False] * 3 + [True] * 3 and set(sample) <= {
        text for _, text in docs[:20]
    }


def test_wide_filters_learn_toxic_phrase_of_individually_benign_words(draw):
    def make_sentence(is_toxic: bool) -> str:
        tokens = words(draw, 8)
        position = draw.randrange(4)
        tokens[position], tokens[position + (1 if is_toxic else 4)] = "get", "lost"
        return " ".join(tokens)

    labels = np.arange(1400) % 4 == 0
    samples = [
        make_sentence(label) if i % 2 == 0 else " ".join(words(draw, 8))
        for i, label in enumerate(labels)
    ]
    classifier = ConvolutionalClassifier(samples[:1200], labels[:1200])
    assert (
        (classifier.probabilities(samples[1200:]) >= 0.5) == labels[1200:]
    ).mean() > 0.95


def test_scores_edge_case_rows_and_very_long_text(spark, model, draw):
    long_text = make_comment(draw, False, 200_000)
    rows = [
        (1, None),
        (None, "GROBNIK!"),
        (2, ""),
        (None, "GROBNIK!"),
        (3, long_text),
        (4, f"{long_text} snarfle"),
    ]
    scores = [
        row.score
        for row in score_toxicity(
            with_conflicting_columns(make_texts_df(spark, rows, 1), "score"), model
        ).collect()
    ]
    assert [score >= 0.5 for score in scores] == [False, True, False, True, False, True]
    assert scores[:2] == pytest.approx(scores[2:4])


def test_calibrates_threshold_per_language(spark):
    cases = [
        ("shy", 0.05, 0),
        ("shy", 0.305, 1),
        ("bold", 0.705, 0),
        ("bold", 0.9, 1),
        ("even", 0.1, 0),
    ]
    cases += [
        ("even", 1.0, 1),
        ("one class", 0.6, 0),
        (None, 0.2, 1),
        (None, 0.1, 0),
        ("shy", None, 1),
    ]
    rows = list(enumerate(cases * 3))
    scored_df = table(
        spark,
        "doc_id long, lang string, score double",
        [(doc_id, *case[:2]) for doc_id, case in rows],
    )
    thresholds_df = calibrate_thresholds(
        scored_df,
        table(spark, LABELS_SCHEMA, [(doc_id, case[2]) for doc_id, case in rows]),
        3,
    )
    assert dict(thresholds_df.collect()) == {"shy": 0.3, "bold": 0.71, "even": 0.5}
    actual = collect_by_id(
        flag_toxic(
            with_conflicting_columns(scored_df, "threshold", "flagged"), thresholds_df
        )
    )
    assert [actual[doc_id].flagged for doc_id in range(10)] == [False, True] * 3 + [
        True,
        False,
        False,
        None,
    ]


def test_calibration_uses_all_labels_except_held_out(
    spark, draw, tmp_path, monkeypatch
):
    docs = [
        (n, "rare" if n < 60 else "common", make_comment(draw, n % 3 == 0, 20))
        for n in range(300)
    ]
    labels_df = table(spark, LABELS_SCHEMA, [(n, int(n % 3 == 0)) for n in range(300)])
    table(spark, "doc_id long, lang string, text string", docs).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    captured = {}

    def calibrate_spy(scored_df, used_labels_df):
        captured.update(
            used=used_labels_df,
            thresholds=calibrate_thresholds(scored_df, used_labels_df),
        )
        return captured["thresholds"]

    monkeypatch.setattr(queries, "calibrate_thresholds", calibrate_spy)
    actual = collect_by_id(queries.toxicity_scores(spark, str(tmp_path)))
    thresholds = dict(captured["thresholds"].collect())
    assert set(thresholds) == {"rare", "common"}
    assert all(actual[n].threshold == thresholds[lang] for n, lang, _ in docs)
    assert collect_by_id(captured["used"]) == collect_by_id(
        labels_df.filter(~is_held_out())
    )


def test_training_texts_and_their_duplicates_get_out_of_fold_scores(spark, draw):
    rows = [(n, make_comment(draw, n % 2 == 0, 10)) for n in range(40)]
    rows += [(41, rows[0][1]), (43, None), (100, rows[2][1]), (101, "never trained on")]
    docs_df = make_texts_df(spark, rows)
    labels_df = table(
        spark, LABELS_SCHEMA, [(n, int(n % 2 == 0)) for n, _ in rows if n < 100]
    )
    sample = toxicity.collect_training_sample(docs_df, labels_df)
    scored_df = toxicity.with_text_hash(docs_df).selectExpr("*", "-1d AS score")
    actual = collect_by_id(toxicity.with_out_of_fold_scores(scored_df, sample, folds=2))
    training_texts = list(dict.fromkeys(row.text for row in sample))
    expected = {"never trained on": -1}
    for fold in (training_texts[::2], training_texts[1::2]):
        out_of_fold_model = toxicity.fit_to_sample(
            [row for row in sample if row.text not in fold]
        )
        expected.update(zip(fold, out_of_fold_model.probabilities(fold)))
    assert [actual[n].score for n, _ in rows] == pytest.approx(
        [expected[text or ""] for _, text in rows], abs=1e-5
    )


def test_handles_empty_input(spark, model):
    labels_df = table(spark, LABELS_SCHEMA, [])
    empty_df = score_toxicity(make_texts_df(spark, []), model)
    assert (
        empty_df.collect()
        == calibrate_thresholds(
            with_conflicting_columns(empty_df, "lang"), labels_df
        ).collect()
        == []
    )
    docs_df = make_texts_df(spark, [(1, "grobnik")])
    assert (
        score_toxicity(docs_df, fit_toxicity_model(docs_df, labels_df)).first().score
        == 0
    )
