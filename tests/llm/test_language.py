import random
from collections import Counter
from itertools import groupby

import pytest

from footfall.llm.language import identify_language, fit_language_profiles
from tests.llm.support import (
    SYLLABLES,
    collect_by_id,
    prose,
    table,
    make_texts_df,
    with_conflicting_columns,
)

PROFILE_SIZE, DOCUMENT_SIZE = 80, 40
TRAINING = [
    (lang, prose(random.Random(seed), 60, lang))
    for seed in range(10)
    for lang in SYLLABLES
]


def ranked_ngrams(text: str, size: int) -> list[str]:
    counts = Counter()
    for is_word, letters in groupby(text, str.isalpha):
        if is_word:
            word = f" {''.join(letters).lower()} "
            counts.update(
                word[i : i + n] for n in (1, 2, 3) for i in range(len(word) - n + 1)
            )
    del counts[" "]
    return sorted(counts, key=lambda ngram: (-counts[ngram], len(ngram), ngram))[:size]


def brute_force(text: str) -> tuple[str, float]:
    doc_ngrams = ranked_ngrams(text, DOCUMENT_SIZE)
    distances = {}
    for lang in sorted(SYLLABLES):
        profile = ranked_ngrams(
            " ".join(sample for label, sample in TRAINING if label == lang),
            PROFILE_SIZE,
        )
        distances[lang] = sum(
            abs(profile.index(ngram) - rank) if ngram in profile else PROFILE_SIZE
            for rank, ngram in enumerate(doc_ngrams)
        )
    best_lang = min(distances, key=distances.get)
    return best_lang, pytest.approx(
        1 - distances[best_lang] / (PROFILE_SIZE * len(doc_ngrams))
    )


@pytest.fixture(scope="module")
def profiles(spark):
    rows = [*TRAINING, (None, "zzz zzz"), ("ka", None), ("xx", "123")]
    return fit_language_profiles(
        with_conflicting_columns(
            table(spark, "lang string, text string", rows), "ngram", "n"
        ),
        PROFILE_SIZE,
    )


def test_distances_match_brute_force_including_multi_window_text(spark, profiles, draw):
    samples = [
        prose(draw, length, lang) for lang in SYLLABLES for length in (1, 5, 200)
    ]
    samples += [
        "KARI-örd, 12 руко!",
        prose(draw, 20_000, "ka") + prose(draw, 60_000, "ul"),
    ]
    actual = collect_by_id(
        identify_language(
            make_texts_df(spark, enumerate(samples)), profiles, DOCUMENT_SIZE
        )
    )
    assert [(row.lang_pred, row.score) for _, row in sorted(actual.items())] == list(
        map(brute_force, samples)
    )
    assert [actual[doc_id].lang_pred for doc_id in (2, 5, 8, 10)] == [*SYLLABLES, "ul"]


def test_handles_edge_case_rows(spark, profiles):
    rows = [
        (1, None),
        (2, ""),
        (3, "12 ... 😀"),
        (4, "日本語"),
        (None, "kari"),
        (None, "kari"),
    ]
    result_df = identify_language(
        with_conflicting_columns(
            make_texts_df(spark, rows, 1), "score", "lang_pred", "lang"
        ),
        profiles,
    )
    assert result_df.columns == ["doc_id", "text", "lang", "lang_pred", "score"]
    actual = [(row.lang_pred, row.score) for row in result_df.collect()]
    assert actual[:4] == [("und", 0), ("und", 0), ("und", 0), ("ka", 0)]
    assert actual[4] == actual[5] and actual[4][1] > 0.4


def test_handles_empty_inputs(spark, profiles):
    assert identify_language(make_texts_df(spark, []), profiles).collect() == []
    empty_profiles = fit_language_profiles(table(spark, "lang string, text string", []))
    assert identify_language(
        make_texts_df(spark, [(1, "kari")]), empty_profiles
    ).first()[2:] == ("und", 0)


def test_rejects_too_many_languages(spark):
    with pytest.raises(ValueError, match="more than 2"):
        fit_language_profiles(
            table(spark, "lang string, text string", TRAINING), 10, max_languages=2
        )
