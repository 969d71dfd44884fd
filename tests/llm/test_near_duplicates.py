from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from footfall.llm import near_duplicates
from footfall.llm.near_duplicates import find_near_duplicates, deduplicate_by_group
from footfall.llm.set_relations import BlockIndex, find_similar_sets
from tests.llm.support import (
    collect_by_id,
    make_texts_df,
    with_conflicting_columns,
    words,
)


def brute_force_clusters(
    docs, shingle_words: int = 5, threshold_percent: int = 80
) -> dict:
    shingles = {}
    for doc_id, text in docs:
        tokens = (text or "").encode().lower().split()
        starts = range(max(len(tokens) - shingle_words, 0) + 1 if tokens else 0)
        shingles[doc_id] = {tuple(tokens[i : i + shingle_words]) for i in starts}
    components, degrees = {doc_id: doc_id for doc_id in shingles}, dict.fromkeys(
        shingles, 0
    )
    for a, b in combinations(shingles, 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap and 100 * overlap >= threshold_percent * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            degrees[a], degrees[b] = degrees[a] + 1, degrees[b] + 1
            min_label, max_label = sorted((components[a], components[b]))
            components = {
                doc_id: min_label if label == max_label else label
                for doc_id, label in components.items()
            }
    return {
        doc_id: (doc_id, len(shingles[doc_id]), components[doc_id], degrees[doc_id])
        for doc_id in shingles
    }


def apply_random_edits(rng, original: list[str], num_edits: int) -> list[str]:
    edited = list(original)
    for _ in range(num_edits):
        position = rng.randrange(len(edited))
        edited[position : position + rng.randrange(3)] = words(rng, rng.randrange(3))
    return edited


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.sets(st.integers(0, 30), max_size=25),
    st.lists(st.sets(st.integers(0, 40), max_size=6), min_size=1, max_size=15),
    st.sampled_from([1, 30, 50, 67, 80, 90, 100]),
)
def test_local_similarity_join_matches_brute_force(base, changes, percent):
    sets = [base ^ change or {99} for change in changes]
    elements = np.array([value for members in sets for value in members])
    sizes = np.array([len(members) for members in sets])
    actual = sorted(
        (set_id, similar.tolist())
        for set_id, similar in find_similar_sets(elements, sizes, percent)
    )
    expected = [
        [
            other_id
            for other_id, b in enumerate(sets)
            if 100 * len(a & b) >= percent * len(a | b)
        ]
        for a in sets
    ]
    assert actual == list(enumerate(expected))


def test_near_duplicates_share_one_index_probe(monkeypatch):
    probes = []
    original_candidates = BlockIndex.candidates
    monkeypatch.setattr(
        BlockIndex,
        "candidates",
        lambda index, probe: probes.append(probe) or original_candidates(index, probe),
    )
    sets = np.tile(np.arange(100), (50, 1))
    sets[np.arange(50), np.arange(50)] += 1000
    assert [
        len(similar)
        for _, similar in find_similar_sets(sets.ravel(), np.full(50, 100), 80)
    ] == [50] * 50
    assert len(probes) == 1


@pytest.mark.parametrize(
    ("shingle_words", "percent", "block_shingles"), [(5, 80, 6000), (2, 55, 2**20)]
)
def test_clusters_and_link_counts_match_brute_force(
    spark, draw, without_broadcasts, shingle_words, percent, block_shingles
):
    hot_doc = words(draw, 90)
    boilerplate = words(draw, 50)
    chain = words(draw, 260)
    corpus = [apply_random_edits(draw, hot_doc, draw.randrange(4)) for _ in range(90)]
    corpus += [boilerplate + words(draw, draw.randrange(1, 40)) for _ in range(40)]
    corpus += [chain[start : start + 100] for start in range(0, 160, 10)]
    for length in range(1, 200, 4):
        original = words(draw, length)
        corpus += [
            original,
            original[: 4 + (length - 4) * 4 // 5 + draw.randrange(2)],
            apply_random_edits(draw, original, 1),
        ]
    corpus += [words(draw, 60) for _ in range(20)]
    docs = [
        (doc_id, " ".join(tokens))
        for doc_id, tokens in zip(draw.sample(range(-500, 500), len(corpus)), corpus)
    ]
    actual = collect_by_id(
        find_near_duplicates(
            make_texts_df(spark, docs), shingle_words, percent, block_shingles
        )
    )
    assert {
        doc_id: tuple(row) for doc_id, row in actual.items()
    } == brute_force_clusters(docs, shingle_words, percent)


def test_templated_pages_collapse_to_one_set_before_join(spark, draw, monkeypatch):
    join_inputs = []
    original_visits = near_duplicates._visits
    monkeypatch.setattr(
        near_duplicates,
        "_visits",
        lambda *args: join_inputs.append(original_visits(*args)) or join_inputs[0],
    )
    # Pages of the first template match each other, those of the second match only the bare template,
    # and those of the third match nothing.
    clique_template, star_template, isolated_template = (
        words(draw, 104) for _ in range(3)
    )
    pages = [(clique_template, 2), (star_template, 20), (isolated_template, 20)] * 60
    corpus = [
        [*template, *(f"own{page}x{n}" for n in range(suffix_length))]
        for page, (template, suffix_length) in enumerate(pages)
    ]
    docs = [
        (doc_id, " ".join(tokens))
        for doc_id, tokens in enumerate([*corpus, *corpus[3:6], star_template])
    ]
    actual = collect_by_id(find_near_duplicates(make_texts_df(spark, docs)))
    assert {
        doc_id: tuple(row) for doc_id, row in actual.items()
    } == brute_force_clusters(docs)
    assert [actual[doc_id][2:] for doc_id in range(3, 9)] == [
        (0, 60),
        (1, 2),
        (5, 1),
        (0, 60),
        (1, 1),
        (8, 0),
    ]
    assert join_inputs[0].count() == 2


def test_handles_edge_case_rows_and_long_texts(spark, draw):
    long_text = words(draw, 60_000)
    short_text = words(draw, 9)
    docs = [
        (1, None),
        (2, ""),
        (3, " \t\n"),
        (4, "One\x0btwo"),
        (5, "one  TWO\n"),
        (6, "É"),
        (7, "é"),
        (8, " ".join(long_text)),
        (9, " ".join(words(draw, 3_000) + long_text[3_000:])),
        (10, " ".join(long_text[:40_000] + words(draw, 20_000))),
        (11, " ".join(short_text)),
        (2**62, " ".join(short_text[:8])),
        (13, "only here but on two rows"),
    ]
    rows = [*docs, docs[-1], (11, "a shorter second text"), (None, "one two")]
    input_df = with_conflicting_columns(
        make_texts_df(spark, rows),
        "n_shingles",
        "shingles",
        "digest",
        "component_id",
        "count",
    )
    result_df = find_near_duplicates(input_df)
    actual = collect_by_id(result_df)
    assert {
        doc_id: tuple(row) for doc_id, row in actual.items()
    } == brute_force_clusters(docs)
    assert [actual[doc_id].component_id for doc_id in (2, 5, 7, 9, 10, 2**62)] == [
        2,
        4,
        7,
        8,
        10,
        11,
    ]
    assert deduplicate_by_group(input_df, result_df).count() == len(rows) - 3


def test_handles_empty_input(spark):
    assert find_near_duplicates(make_texts_df(spark, [])).collect() == []
