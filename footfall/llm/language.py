"""Language identification by rank-order profiles of character n-grams (Cavnar and Trenkle, 1994).

A profile lists n-grams of one to three characters by descending frequency, with ties broken by length and then
alphabetically. N-grams are extracted from lowercased runs of letters, padded with a space on each side.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from footfall.llm.batches import (
    CHUNK_BYTES,
    CharacterMap,
    chunk_by_bytes,
    find_run_starts,
    with_text_columns,
)
from footfall.operators.ranking import top_k_per_group

UNDETERMINED_LANGUAGE = "und"
PROFILE_SIZE = 1000
DOCUMENT_PROFILE_SIZE = 300
MAX_LANGUAGES = 1000

_SPACE_CODE_POINT = ord(" ")
_CODE_POINT_BITS = 21
_WINDOW_CHARACTERS = 2**17

NgramCounts = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class LanguageProfiles:
    """``ranks[i, j]`` is the zero-based rank of ``ngrams[i]`` in the profile of ``languages[j]``, or -1 if absent."""

    languages: list[str]
    ngrams: np.ndarray
    ranks: np.ndarray
    size: int

    def nearest(self, document_profile: np.ndarray) -> tuple[str, float]:
        """Return the language with the lowest out-of-place distance and its score, ``1 - distance / max_distance``."""
        if not len(document_profile) or not self.languages:
            return UNDETERMINED_LANGUAGE, 0.0
        indices = self.ngrams.searchsorted(document_profile).clip(
            max=len(self.ngrams) - 1
        )
        doc_ranks = np.flatnonzero(self.ngrams[indices] == document_profile)
        language_ranks = self.ranks[indices[doc_ranks]]
        # A missing n-gram incurs the maximum penalty, `size`, so a match scores `size` minus its rank difference.
        scores = (
            (self.size - np.abs(language_ranks - doc_ranks[:, None]))
            * (language_ranks >= 0)
        ).sum(axis=0)
        best = scores.argmax()
        return self.languages[best], float(scores[best]) / (
            self.size * len(document_profile)
        )


def fit_language_profiles(
    docs: DataFrame,
    profile_size: int = PROFILE_SIZE,
    max_languages: int = MAX_LANGUAGES,
) -> LanguageProfiles:
    """Build a profile of the ``profile_size`` most frequent n-grams per ``lang``, using each ``text`` in full.

    Rows with a null in either column are ignored, and duplicate rows are counted each time. Counts are pre-aggregated
    before the shuffle, and only the profiles are collected to the driver. Raises ``ValueError`` if the profiles
    have more than ``profile_size * max_languages`` entries in total.
    """
    labelled = docs.select(
        col("lang").cast("string"), col("text").cast("string")
    ).dropna()
    partial_counts = labelled.mapInArrow(
        _count_ngrams_by_language, "lang string, ngram long, n long"
    )
    total_counts = partial_counts.groupBy("lang", "ngram").agg(F.sum("n").alias("n"))
    top_ngrams = (
        top_k_per_group(total_counts, ["lang"], "n", "ngram", profile_size)
        .limit(profile_size * max_languages + 1)
        .toArrow()
    )
    if len(top_ngrams) > profile_size * max_languages:
        raise ValueError(f"lang has more than {max_languages} values")
    languages, language_indices = np.unique(
        top_ngrams["lang"].to_numpy(), return_inverse=True
    )
    ngrams, ngram_indices = np.unique(
        top_ngrams["ngram"].to_numpy(), return_inverse=True
    )
    ranks = np.full((len(ngrams), len(languages)), -1, np.int32)
    ranks[ngram_indices, language_indices] = top_ngrams["place"].to_numpy() - 1
    return LanguageProfiles(languages.tolist(), ngrams, ranks, profile_size)


def identify_language(
    docs: DataFrame,
    profiles: LanguageProfiles,
    document_profile_size: int = DOCUMENT_PROFILE_SIZE,
) -> DataFrame:
    """Add ``lang_pred`` and a ``score`` from 0 to 1, using the top ``document_profile_size`` n-grams of each ``text``.

    Texts that are null or contain no letters get ``und`` and 0, as do all texts if there are no profiles. Ties are
    broken alphabetically by language. Long texts are counted in windows, not truncated. Every row, including
    duplicates, is classified independently. Existing columns are kept unless an output column has the same name.
    """
    char_map = CharacterMap(_normalize_character)
    profile_size = min(document_profile_size, profiles.size)

    def predict(text: str) -> tuple[str, float]:
        ngrams, counts = _count_ngrams(text, char_map)
        return profiles.nearest(
            ngrams[np.argsort(-counts, kind="stable")[:profile_size]]
        )

    return with_text_columns(
        docs,
        lambda texts: list(zip(*map(predict, texts))),
        "lang_pred string, score double",
    )


def _normalize_character(character: str) -> int:
    return ord(character.lower()[0]) if character.isalpha() else _SPACE_CODE_POINT


def _count_ngrams(text: str, char_map: CharacterMap) -> NgramCounts:
    """Return a text's distinct n-grams, as bit-packed code points in ascending order, and their counts."""
    padded = f" {text} "
    starts = range(0, max(len(text), 1), _WINDOW_CHARACTERS)
    return _merge_counts(
        _count_window_ngrams(char_map(padded[start : start + _WINDOW_CHARACTERS + 2]))
        for start in starts
    )


def _count_window_ngrams(code_points: np.ndarray) -> NgramCounts:
    positions = np.flatnonzero(code_points[1:-1] != _SPACE_CODE_POINT)
    code_points = code_points.astype(np.int64)
    prev_chars = code_points.take(positions)
    unigrams = code_points[1:].take(positions)
    next_chars = code_points[2:].take(positions)
    bigrams = unigrams << _CODE_POINT_BITS | next_chars
    word_start_bigrams = (
        _SPACE_CODE_POINT << _CODE_POINT_BITS
        | unigrams[prev_chars == _SPACE_CODE_POINT]
    )
    trigrams = prev_chars << 2 * _CODE_POINT_BITS | bigrams
    return np.unique(
        np.concatenate([unigrams, word_start_bigrams, bigrams, trigrams]),
        return_counts=True,
    )


def _merge_counts(partial_counts: Iterable[NgramCounts]) -> NgramCounts:
    partial_counts = iter(partial_counts)
    ngrams, counts = next(partial_counts)
    for next_ngrams, next_counts in partial_counts:
        ngrams = np.concatenate([ngrams, next_ngrams])
        counts = np.concatenate([counts, next_counts])
        order = np.argsort(ngrams, kind="stable")
        starts = find_run_starts(ngrams[order])
        ngrams = ngrams[order[starts]]
        counts = np.add.reduceat(counts[order], starts)
    return ngrams, counts


def _count_ngrams_by_language(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    char_map = CharacterMap(_normalize_character)
    for batch in batches:
        for lang in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            text_chunks = (
                " ".join(texts[rows].to_pylist())
                for rows in chunk_by_bytes(texts, CHUNK_BYTES)
            )
            ngrams, counts = _merge_counts(
                _count_ngrams(text, char_map) for text in text_chunks
            )
            yield pa.record_batch(
                {"lang": pa.repeat(lang, len(ngrams)), "ngram": ngrams, "n": counts}
            )
