"""Span tagging from word shapes, using a conditional random field (CRF) over each line.

Text is tokenized on whitespace. A token's shape maps uppercase letters to ``A``, other letters to ``a`` and digits
to ``0``, and keeps ASCII punctuation. A corpus has few distinct shapes, so features are computed once per shape.
"""

import re
from collections.abc import Sequence
from string import punctuation
from typing import NamedTuple

import numpy as np

from footfall.llm.batches import (
    CharacterMap,
    lengths_to_offsets,
    to_packed_column,
    find_run_starts,
    find_true_runs,
)
from footfall.llm.crf import PackedSequences
from footfall.llm.learning import Adam

_PASSES, _LEARNING_RATE, _PENALTY = 200, 0.1, 0.05
_FORBIDDEN_SCORE = -1e4
_SHAPE_CACHE_SIZE = 50_000
# Context window: relative offsets of the tokens whose shapes contribute to a token's emission scores.
_CONTEXT_OFFSETS = (-1, 0, 1)
_PADDING_SHAPE = b""
# Matches a shape without its surrounding punctuation. Keeps a leading plus sign and a parenthesis that closes inside.
_CORE_PATTERN = re.compile(rb"(?:\((?=\+?0+\)))?\+?[Aa0](?:.*[Aa0])?")


class Span(NamedTuple):
    """A text span given by zero-based code point offsets, with the end exclusive."""

    kind: str
    start: int
    end: int


class _TokenizedTexts:
    """Tokens of a batch of texts: their offsets in the concatenated text, one sequence per line, and their shapes.

    For each column of the packed sequences, ``context[i]`` holds the index into ``shapes`` of the token at
    ``_CONTEXT_OFFSETS[i]``.
    """

    def __init__(self, texts: Sequence[str], shape_encoder: CharacterMap):
        self.marks = shape_encoder("\n".join(texts)).astype(np.uint8)
        self.text_starts = lengths_to_offsets([len(text) + 1 for text in texts])
        is_token_char = self.marks > ord(" ")
        self.starts, self.ends = find_true_runs(is_token_char)
        encoded = to_packed_column(
            self.marks[is_token_char], self.ends - self.starts
        ).dictionary_encode()
        self.shapes, shape_ids = [
            _PADDING_SHAPE,
            *encoded.dictionary.to_pylist(),
        ], encoded.indices.to_numpy() + 1
        line_ids = np.flatnonzero(self.marks == ord("\n")).searchsorted(self.starts)
        self.chains = PackedSequences(
            np.diff(find_run_starts(line_ids), append=len(line_ids))
        )
        shape_ids, line_ids, indices = (
            np.pad(shape_ids, 1),
            np.pad(line_ids, 1),
            self.chains.tokens + 1,
        )
        self.context = [
            np.where(
                line_ids[indices + offset] == line_ids[indices],
                shape_ids[indices + offset],
                0,
            )
            for offset in _CONTEXT_OFFSETS
        ]

    def emissions(self, shape_scores: np.ndarray) -> np.ndarray:
        """Return emission scores by state and column, given scores indexed by shape, context position and state."""
        by_position = np.ascontiguousarray(shape_scores.transpose(1, 2, 0))
        return sum(
            scores.take(shape_ids, axis=1)
            for scores, shape_ids in zip(by_position, self.context, strict=True)
        )


class ShapeTagger:
    """A CRF tagger trained on ``texts`` and their labelled ``spans`` by maximum likelihood with a Gaussian prior.

    States use BIO encoding: 0 is outside any span, and each kind has an odd begin state followed by its inside state.
    """

    def __init__(self, texts: Sequence[str], spans: Sequence[Sequence[Span]]):
        self.kinds = sorted({span.kind for text_spans in spans for span in text_spans})
        self._shape_of = CharacterMap(_encode_character_shape)
        self._known_shapes = {}
        tokens = _TokenizedTexts(texts, self._shape_of)
        n_states = 2 * len(self.kinds) + 1
        features = [_extract_features(shape) for shape in tokens.shapes]
        self._numbers = {
            name: feature_id
            for feature_id, name in enumerate(sorted(set().union(*features)))
        }
        feature_shape_ids = np.repeat(
            np.arange(len(features)), [len(names) for names in features]
        )
        feature_ids = np.array(
            [self._numbers[name] for names in features for name in names]
        )
        shape_starts = find_run_starts(feature_shape_ids)

        states = self._states_of(tokens, spans)[tokens.chains.tokens]
        true_states = np.eye(n_states)[:, states]
        true_transitions = tokens.chains.count_transitions(states, n_states)
        weights = np.zeros((len(self._numbers), len(_CONTEXT_OFFSETS), n_states))
        transitions = np.zeros((n_states, n_states))
        optimizer = Adam([weights, transitions], _LEARNING_RATE, _PASSES)
        transition_mask = _build_transition_mask(n_states)
        for _ in range(_PASSES):
            emissions = tokens.emissions(
                np.add.reduceat(weights[feature_ids], shape_starts)
            )
            expected_states, expected_transitions = tokens.chains.expectations(
                emissions, transitions + transition_mask
            )
            shape_gradient = np.zeros((len(features), *weights.shape[1:]))
            gradient = _PENALTY * weights
            for position, shape_ids in enumerate(tokens.context):
                np.add.at(
                    shape_gradient[:, position],
                    shape_ids,
                    (expected_states - true_states).T,
                )
            np.add.at(gradient, feature_ids, shape_gradient[feature_shape_ids])
            optimizer.step(
                [
                    gradient,
                    expected_transitions - true_transitions + _PENALTY * transitions,
                ]
            )
        self._weights = weights.astype(np.float32)
        self._transitions = (transitions + transition_mask).astype(np.float32)

    def tag(self, texts: Sequence[str]) -> list[list[Span]]:
        """Return the predicted spans of each text, in order. All lines of all texts are decoded as one batch."""
        tokens = _TokenizedTexts(texts, self._shape_of)
        emissions = tokens.emissions(
            np.array([self._score(shape) for shape in tokens.shapes])
        )
        states = tokens.chains.viterbi(emissions, self._transitions)[
            tokens.chains.columns
        ]
        first_tokens = np.flatnonzero(states & 1)
        boundaries = np.flatnonzero(np.append((states & 1 == 1) | (states == 0), True))
        last_tokens = boundaries[boundaries.searchsorted(first_tokens, "right")] - 1
        spans = [[] for _ in texts]
        for state, start, end in zip(
            states[first_tokens],
            tokens.starts[first_tokens],
            tokens.ends[last_tokens],
            strict=True,
        ):
            if core := _CORE_PATTERN.search(tokens.marks[start:end].tobytes()):
                text_index = tokens.text_starts.searchsorted(start, "right") - 1
                offset = int(start - tokens.text_starts[text_index])
                spans[text_index].append(
                    Span(
                        self.kinds[state // 2],
                        offset + core.start(),
                        offset + core.end(),
                    )
                )
        return spans

    def _score(self, shape: bytes) -> np.ndarray:
        if shape not in self._known_shapes:
            if len(self._known_shapes) >= _SHAPE_CACHE_SIZE:
                self._known_shapes.clear()
            feature_ids = [
                self._numbers[name]
                for name in _extract_features(shape)
                if name in self._numbers
            ]
            self._known_shapes[shape] = self._weights[feature_ids].sum(axis=0)
        return self._known_shapes[shape]

    def _states_of(
        self, tokens: _TokenizedTexts, spans: Sequence[Sequence[Span]]
    ) -> np.ndarray:
        """Label each token with the BIO state of the span it overlaps. Skip spans sharing a token with an earlier one."""
        states = np.zeros(len(tokens.starts), np.int64)
        is_line_start = (
            tokens.context[_CONTEXT_OFFSETS.index(-1)][tokens.chains.columns] == 0
        )
        for text_index, text_spans in enumerate(spans):
            text_start, next_start = tokens.text_starts[text_index : text_index + 2]
            for kind, start, end in text_spans:
                first = tokens.ends.searchsorted(text_start + max(start, 0), "right")
                stop = tokens.starts.searchsorted(min(text_start + end, next_start))
                if first < stop and not states[first:stop].any():
                    begin_state = 2 * self.kinds.index(kind) + 1
                    states[first:stop] = np.where(
                        is_line_start[first:stop], begin_state, begin_state + 1
                    )
                    states[first] = begin_state
        return states


def _encode_character_shape(character: str) -> int:
    if character.isspace():
        return ord("\n" if character in "\n\r" else " ")
    if character.isalpha():
        return ord("A" if character.isupper() else "a")
    return ord(
        "0" if character.isdecimal() else character if character in punctuation else "~"
    )


def _extract_features(shape: bytes) -> list[bytes]:
    if shape == _PADDING_SHAPE:
        return [b"no word"]
    match = _CORE_PATTERN.search(shape)
    start, end = match.span() if match else (0, len(shape))
    core = shape[start:end]
    n_digits = core.count(b"0")
    n_letters = core.count(b"a") + core.count(b"A")
    # Collapse letter runs, dropping their length and case. Digit runs keep their length.
    pattern = re.sub(rb"[Aa]+", b"a", core)
    return [
        b"word",
        b"pattern " + pattern,
        b"outline " + re.sub(rb"0+", b"0", pattern),
        b"frame " + re.sub(rb"[a0]+", b"x", pattern),
        b"digits %d, letters %d" % (min(n_digits, 20), n_letters > 0),
        b"has digits %d, letters %d" % (n_digits > 0, n_letters > 0),
        b"opens with " + shape[:start][-1:],
        b"closes with " + shape[end:][:1],
        *(b"holds %c" % symbol for symbol in sorted(set(core) - set(b"Aa0"))),
    ]


def _build_transition_mask(n_states: int) -> np.ndarray:
    """Build transition scores that let an inside state follow only a begin or inside state of the same kind."""
    mask = np.zeros((n_states, n_states))
    for inside_state in range(2, n_states, 2):
        mask[:, inside_state] = _FORBIDDEN_SCORE
        mask[inside_state - 1 : inside_state + 1, inside_state] = 0
    return mask
