import re
from itertools import pairwise, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from footfall.llm.crf import PackedSequences
from footfall.llm.personal_data import (
    EXAMPLE_SCHEMA,
    load_bundled_examples,
    find_personal_data,
    match_patterns,
    parse_example,
    train_tagger,
)
from tests.llm.support import prose, table, make_texts_df, with_conflicting_columns

# All addresses and numbers in this file are synthetic test data.
UNSEEN_EXAMPLES = [
    "kari tomu {phone:(909) 555-0191} nesha ri",
    "bei Fragen {phone:718-555-0133}, sonst nicht",
    "({phone:+48 22 555 01 77}) is the desk",
    "to {email:olga.k[at]post.example.org}. Thanks",
    "paid by {card:9807 9157 6280 4490} in May",
    "ne {card:1234567812345678} ka",
    "from {ip:2001:db8:77aa:0:0:1b2c:3d4:9e01} today",
    "{phone:+1 (974) 555-0136} {card:4018709761430345} to",
    "On 2021-07-04 about 2,400 people paid $19.99 for version 5.2.",
    "In 1871 and 1905 the census counted 48210 homes (see p. 17).",
    "KARI!! TOMU,!! ne$$$ sha### | ri |",
]
TEXT_FRAGMENTS = [
    "@",
    ".",
    "-",
    " ",
    "+",
    "(",
    ")",
    "_",
    "a",
    "b.c",
    "x@y.z",
    "0",
    "007",
    "256",
    "1.2",
    "10.0.0.1",
    "555 0132",
]
TEXT_FRAGMENTS += ["4111111111111111", "+1 415", "é", "٣", "\n"]


def reference_matches(text: str) -> list[tuple]:
    def extract_digits(match: str) -> list[int]:
        return [int(digit) for digit in re.findall("[0-9]", match)]

    def is_luhn_valid(match: str) -> bool:
        weighted = (
            digit * (1 + position % 2)
            for position, digit in enumerate(reversed(extract_digits(match)))
        )
        return sum(value - 9 * (value > 9) for value in weighted) % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda match: 14 <= len(extract_digits(match)) <= 19
            and is_luhn_valid(match),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda match: 10 <= len(extract_digits(match)) <= 15,
        ),
    }
    spans = [
        (kind, *m.span())
        for kind, (pattern, is_valid) in rules.items()
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def tagger(spark):
    return train_tagger(load_bundled_examples(spark))


@settings(max_examples=1000, deadline=None, database=None, derandomize=True)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=20).map("".join))
def test_linear_time_patterns_match_reference_regexes(text):
    assert match_patterns(text) == reference_matches(text)


def test_viterbi_and_marginals_match_brute_force():
    rng = np.random.default_rng(0)
    lengths = np.array([3, 1, 5, 0, 2, 5])
    emissions = rng.normal(size=(3, lengths.sum()))
    transitions = rng.normal(size=(3, 3))
    sequences = PackedSequences(lengths)
    best_labels = []
    marginals = np.zeros_like(emissions)
    transition_counts = np.zeros((3, 3))
    for start, end in pairwise([0, *np.cumsum(lengths[lengths > 0])]):
        paths, tokens = list(product(range(3), repeat=end - start)), np.arange(
            start, end
        )
        weights = np.exp(
            [
                emissions[path, tokens].sum() + transitions[(0, *path[:-1]), path].sum()
                for path in paths
            ]
        )
        best_labels += paths[weights.argmax()]
        for path, probability in zip(paths, weights / weights.sum()):
            marginals[path, tokens] += probability
            np.add.at(transition_counts, ((0, *path[:-1]), path), probability)
    assert (
        sequences.viterbi(emissions[:, sequences.tokens], transitions)[
            sequences.columns
        ].tolist()
        == best_labels
    )
    actual_marginals, actual_counts = sequences.expectations(
        emissions[:, sequences.tokens], transitions
    )
    assert np.allclose(
        actual_marginals[:, sequences.columns], marginals
    ) and np.allclose(actual_counts, transition_counts)


def test_tagger_detects_unseen_formats_missed_by_patterns(tagger):
    samples, spans = zip(*map(parse_example, UNSEEN_EXAMPLES))
    assert tagger.tag(samples) == list(spans)
    assert [tagger.tag([text])[0] for text in samples] == list(spans)
    assert sum(len(match_patterns(text)) for text in samples) == 1


def test_handles_edge_case_rows_and_long_texts(spark, tagger, draw):
    long_line = prose(draw, 30_000)
    cases = [
        (None, None),
        ("", ""),
        ("\n \n", "\n \n"),
        (
            "😀 mail ann@example.org,\nor ring (909) 555-0191.",
            "😀 mail [EMAIL],\nor ring [PHONE].",
        ),
        ("via 10.0.0.1@example.org", "via [EMAIL]"),
        (f"{long_line} at 10.1.2.3", f"{long_line} at [IP]"),
        (
            f"{'a' * 300_000} or {'1' * 300_000} or b@example.org",
            f"{'a' * 300_000} or {'1' * 300_000} or [EMAIL]",
        ),
    ]
    rows = [(None, text) for text, _ in cases * 2]
    actual = find_personal_data(
        with_conflicting_columns(make_texts_df(spark, rows, 1), "spans", "redacted"),
        tagger,
    ).collect()
    assert [row.redacted for row in actual] == [redacted for _, redacted in cases * 2]
    assert [tuple(span) for span in actual[3].spans] == [
        ("email", 7, 22, True),
        ("phone", 32, 46, False),
    ]
    assert [tuple(span) for span in actual[4].spans] == [
        ("email", 4, 24, True),
        ("ip", 4, 12, True),
    ]
    assert actual[0].spans == []


def test_learns_custom_entity_type_despite_malformed_rows(spark):
    rows = [
        parse_example(f"the car {{plate:AB-{number}-CD}} left at {number}")
        for number in range(100, 110)
    ]
    rows += [
        (None, None),
        ("plain", None),
        ("a b", [None, ("plate", None, 1), ("plate", 50, 60)]),
        ("", []),
    ]
    assert train_tagger(table(spark, EXAMPLE_SCHEMA, rows)).tag(
        ["we saw XY-777-ZZ there"]
    ) == [[("plate", 7, 16)]]


def test_handles_empty_inputs(spark, tagger):
    assert find_personal_data(make_texts_df(spark, []), tagger).collect() == []
    untrained_tagger = train_tagger(table(spark, EXAMPLE_SCHEMA, []))
    assert (
        find_personal_data(make_texts_df(spark, [(1, "at 10.1.2.3")]), untrained_tagger)
        .first()
        .redacted
        == "at [IP]"
    )
