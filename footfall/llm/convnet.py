"""A small convolutional text classifier (Kim, 2014) over hashed word embeddings, implemented in NumPy.

A word's embedding is the sum of the embedding table rows for the word and a few of its prefixes. Filters of several
widths are convolved over the full text, and their max-pooled activations feed a logistic output layer.
"""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from footfall.llm.batches import (
    CharacterMap,
    distinct,
    mix_hashes,
    lengths_to_offsets,
    expand_ranges,
    find_true_runs,
)
from footfall.llm.learning import Adam, sigmoid

NUM_BUCKETS = 2**18
EMBEDDING_DIM = 8
FILTER_WIDTHS = (1, 2, 3)
FILTERS_PER_WIDTH = 8
PREFIX_LENGTHS = (3, 5, 7)

_MAX_FILTER_WIDTH = max(FILTER_WIDTHS)
_STEPS, _BATCH_TEXTS = 500, 32
_LEARNING_RATE = 0.01
_EMBEDDING_RATE = 0.5
_PENALTY = 1e-3


class ConvolutionalClassifier:
    """Binary classifier trained on ``texts`` and boolean ``labels``. Always predicts 0 if no label is positive.

    With max pooling a single word can decide the prediction, so a neutral word must not collide with a predictive
    one. Each bucket therefore stores the full hash of one feature, and all other hashes map to the zero padding row.
    """

    def __init__(self, texts: Sequence[str], labels: np.ndarray):
        rng = np.random.default_rng(0)
        self._letters = CharacterMap(_normalize_character)
        self._owners = np.zeros(NUM_BUCKETS, np.uint64)
        self._table = np.zeros((NUM_BUCKETS + 1, EMBEDDING_DIM), np.float32)
        widths = np.repeat(FILTER_WIDTHS, FILTERS_PER_WIDTH)
        self._reach = (
            np.arange(_MAX_FILTER_WIDTH * EMBEDDING_DIM)
            < widths[:, None] * EMBEDDING_DIM
        )
        self._filters = (rng.normal(0, 0.1, self._reach.shape) * self._reach).astype(
            np.float32
        )
        self._filter_biases, self._weights = np.zeros((2, len(widths)), np.float32)
        self._bias = np.array([0 if labels.any() else -np.inf], np.float32)
        if labels.any():
            corrections = self._claim_buckets(texts, labels, rng)
            self._train(
                [self._rows([text])[0] for text in texts],
                labels.astype(np.int64),
                corrections,
                rng,
            )

    def probabilities(self, texts: Sequence[str]) -> np.ndarray:
        """Return the positive-class probability of each text, without truncating it."""
        indices, offsets = self._rows(texts)
        pooled = np.maximum.reduceat(
            self._filters @ _build_sliding_windows(self._embed(indices)).T,
            offsets[:-1],
            axis=1,
        ).T
        return sigmoid(
            np.maximum(pooled.astype(float) + self._filter_biases, 0) @ self._weights
            + self._bias
        )

    def _hash_words(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the word and prefix hashes (one column per word) and the word count of each text."""
        code_points = self._letters(" ".join(texts))
        starts, ends = find_true_runs(code_points > 0)
        offsets = lengths_to_offsets(ends - starts)
        positions = np.arange(offsets[-1]) - np.repeat(offsets[:-1], ends - starts)
        cumulative = np.zeros(offsets[-1] + 1, np.uint64)
        np.cumsum(
            mix_hashes(
                (positions << 32 | code_points[code_points > 0]).view(np.uint64)
            ),
            out=cumulative[1:],
        )
        feature_ends = [
            offsets[1:],
            *(
                np.minimum(offsets[:-1] + length, offsets[1:])
                for length in PREFIX_LENGTHS
            ),
        ]
        hashes = np.array(
            [
                cumulative[end] - cumulative[offsets[:-1]] + np.uint64(i)
                for i, end in enumerate(feature_ends)
            ]
        )
        return hashes, np.diff(
            starts.searchsorted(lengths_to_offsets([len(text) + 1 for text in texts]))
        )

    def _rows(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the embedding indices (one column per word, each text left-padded) and the text offsets."""
        hashes, lengths = self._hash_words(texts)
        buckets = _hash_to_bucket(hashes)
        offsets = lengths_to_offsets(lengths + _MAX_FILTER_WIDTH)
        indices = np.full((len(hashes), offsets[-1]), NUM_BUCKETS, np.int32)
        indices[:, expand_ranges(offsets[:-1] + _MAX_FILTER_WIDTH, lengths)] = np.where(
            self._owners[buckets] == hashes, buckets, NUM_BUCKETS
        )
        return indices, offsets

    def _embed(self, indices: np.ndarray) -> np.ndarray:
        return sum(
            self._table.take(feature_indices, axis=0) for feature_indices in indices
        )

    def _claim_buckets(
        self, texts: Sequence[str], labels: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        """Assign each bucket to its most predictive hash and initialize dimension 0 to its naive Bayes weight.

        Gradients only reach the words selected by max pooling, so random initialization would rarely find the few
        predictive words in a long text. Returns leave-one-out corrections to the initial weights, indexed by label
        and embedding row. Training adds them so that a text's own label does not leak into its features.
        """
        text_hashes = [distinct(self._hash_words([text])[0]) for text in texts]
        hashes, is_positive = np.concatenate(text_hashes), np.repeat(
            labels, [len(features) for features in text_hashes]
        )
        positive_hashes = np.sort(hashes[is_positive])
        hashes, doc_counts = np.unique(hashes, return_counts=True)
        hashes, doc_counts = hashes[doc_counts > 1], doc_counts[doc_counts > 1]
        pos_counts = positive_hashes.searchsorted(
            hashes, "right"
        ) - positive_hashes.searchsorted(hashes, "left")
        prior = (labels.sum() + 1) / (len(labels) + 2)
        order = np.argsort(
            -_compute_naive_bayes_weights(pos_counts, doc_counts - pos_counts, prior),
            kind="stable",
        )
        buckets, first_indices = np.unique(
            _hash_to_bucket(hashes[order]), return_index=True
        )
        self._owners[buckets], pos_counts, neg_counts = (
            values[order[first_indices]]
            for values in (hashes, pos_counts, doc_counts - pos_counts)
        )
        self._table[buckets] = rng.normal(0, 0.01, (len(buckets), EMBEDDING_DIM))
        self._table[buckets, 0] = _compute_naive_bayes_weights(
            pos_counts, neg_counts, prior
        )
        leave_one_out = np.zeros((2, NUM_BUCKETS + 1), np.float32)
        leave_one_out[:, buckets] = _compute_naive_bayes_weights(
            pos_counts, neg_counts - 1, prior
        ), _compute_naive_bayes_weights(pos_counts - 1, neg_counts, prior)
        return leave_one_out - self._table[:, 0]

    def _train(
        self,
        encoded_texts: list[np.ndarray],
        labels: np.ndarray,
        corrections: np.ndarray,
        rng: np.random.Generator,
    ) -> None:
        optimizer = Adam(
            [self._filters, self._filter_biases, self._weights, self._bias],
            _LEARNING_RATE,
            _STEPS,
        )
        for _ in range(_STEPS):
            batch = rng.integers(len(encoded_texts), size=_BATCH_TEXTS)
            indices, lengths = np.hstack([encoded_texts[i] for i in batch]), [
                encoded_texts[i].shape[1] for i in batch
            ]
            embeddings = self._embed(indices)
            embeddings[:, 0] += corrections[
                np.repeat(labels[batch], lengths), indices
            ].sum(axis=0)
            windows = _build_sliding_windows(embeddings)
            activations = self._filters @ windows.T
            max_positions = np.array(
                [
                    start + activations[:, start:end].argmax(1)
                    for start, end in pairwise(lengths_to_offsets(lengths))
                ]
            )
            pooled = np.maximum(
                np.take_along_axis(activations.T, max_positions, axis=0)
                + self._filter_biases,
                0,
            )

            logit_grads = (
                sigmoid(pooled @ self._weights + self._bias) - labels[batch]
            ) / len(batch)
            activation_grads = logit_grads[:, None] * self._weights * (pooled > 0)
            embedding_grads = (
                (activation_grads[:, :, None] * self._filters)
                .reshape(-1, EMBEDDING_DIM)
                .astype(np.float32)
            )
            # A window that runs past the last text wraps around to the padding before the first.
            for feature_indices in indices.take(
                (max_positions[:, :, None] + np.arange(_MAX_FILTER_WIDTH)).ravel(),
                axis=1,
                mode="wrap",
            ):
                np.subtract.at(
                    self._table, feature_indices, _EMBEDDING_RATE * embedding_grads
                )
            self._table[NUM_BUCKETS] = 0
            filter_grads = (
                np.einsum("tf,tfw->fw", activation_grads, windows[max_positions])
                * self._reach
                + _PENALTY * self._filters
            )
            optimizer.step(
                [
                    filter_grads,
                    activation_grads.sum(axis=0),
                    logit_grads @ pooled + _PENALTY * self._weights,
                    logit_grads.sum(),
                ]
            )


def _build_sliding_windows(embeddings: np.ndarray) -> np.ndarray:
    """Concatenate each word's embedding with those of the following words, up to the maximum filter width."""
    padded = np.pad(embeddings.ravel(), (0, (_MAX_FILTER_WIDTH - 1) * EMBEDDING_DIM))
    return np.ascontiguousarray(
        sliding_window_view(padded, _MAX_FILTER_WIDTH * EMBEDDING_DIM)[::EMBEDDING_DIM]
    )


def _compute_naive_bayes_weights(
    pos_counts: np.ndarray, neg_counts: np.ndarray, prior: float
) -> np.ndarray:
    """Return each feature's naive Bayes log-count ratio minus its standard error, clipped below at 0."""
    pos_counts = pos_counts.clip(min=0) + prior
    neg_counts = neg_counts.clip(min=0) + (1 - prior)
    return (
        np.log(pos_counts / neg_counts * (1 - prior) / prior)
        - np.sqrt(1 / pos_counts + 1 / neg_counts)
    ).clip(min=0)


def _normalize_character(character: str) -> int:
    return ord(character.lower()[0]) if character.isalnum() else 0


def _hash_to_bucket(hashes: np.ndarray) -> np.ndarray:
    return (hashes & np.uint64(NUM_BUCKETS - 1)).astype(np.int32)
