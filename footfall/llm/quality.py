"""Text quality classifier trained by positive-unlabelled (PU) learning on trusted documents and web text.

Web text is a mixture of positives (good text) and negatives (bad text). Given the class prior, the risk on negatives
is the risk on all text minus the positives' contribution. Training minimises this unbiased risk estimate and
constrains it to be non-negative, since a negative estimate leads to overfitting (Kiryo et al., 2017). The prior is
obtained by best-bin estimation (Garg et al., 2021).
"""

import math
import unicodedata
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    count,
    floor,
    lit,
    tanh,
    zip_with,
)

from footfall.llm.batches import (
    CharacterMap,
    distinct,
    flatten_list_column,
    hash_ngrams,
    hash_words,
    split_words,
    with_text_columns,
)
from footfall.llm.frames import bounded_sample, stored
from footfall.llm.learning import Adam, sigmoid

SAMPLE_SIZE = 20_000

CHARACTER_KINDS = (
    "lower",
    "upper",
    "digit",
    "space",
    "line_break",
    "stop",
    "pause",
    "quote",
    "symbol",
)
# Inclusive upper bounds of the word length buckets, in bytes.
_WORD_LENGTH_BOUNDS = (1, 3, 5, 8, 12, 20)
_REPETITION_NGRAM_SIZES = (1, 2, 5)
SIGNALS = (
    *(f"{kind}_characters" for kind in CHARACTER_KINDS),
    *(f"words_up_to_{length}_bytes" for length in _WORD_LENGTH_BOUNDS),
    "longer_words",
    *(f"repeated_{n}_grams" for n in _REPETITION_NGRAM_SIZES),
    "doubled_words",
    "repeated_lines",
    "log_words",
    "brevity",
)

_PASSES = 400
_LEARNING_RATE = 0.05
_LEAST_SPREAD = 0.05
# The ranker uses stronger L2 regularisation, since overfitting the trusted sample would underestimate the prior.
_RISK_PENALTY, _RANKER_PENALTY = 3e-4, 3e-2
_SCORE_BINS = 200
_PRIOR_RANGE = (0.01, 0.99)


@dataclass(frozen=True)
class LogisticScorer:
    """A logistic model with one weight per feature in ``SIGNALS``."""

    weights: list[float]
    bias: float

    def probability(self) -> Column:
        """Return the probability that a row's text is good, given its ``signals``."""
        terms = zip_with(
            "signals", lit(self.weights), lambda signal, weight: signal * weight
        )
        logit = aggregate(terms, lit(self.bias), lambda acc, term: acc + term)
        return (1 + tanh(logit / 2)) / 2


@dataclass(frozen=True)
class QualityModel:
    """A scorer and the class prior (the fraction of good text) it was fitted with."""

    scorer: LogisticScorer
    prior: float


def with_quality_signals(docs: DataFrame) -> DataFrame:
    """Add a ``signals`` feature vector for each full ``text``, covering character classes, word lengths and repetition.

    The vector is null for null or blank text. Duplicate rows and other columns are preserved, and an existing
    ``signals`` column is overwritten.
    """
    character_map = CharacterMap(_classify_character)
    return with_text_columns(
        docs,
        lambda texts: [[_compute_signals(text, character_map) for text in texts]],
        "signals array<float>",
    )


def fit_quality_model(
    corpus: DataFrame,
    trusted: DataFrame,
    prior: float | None = None,
    sample_size: int = SAMPLE_SIZE,
) -> QualityModel:
    """Fit a quality model on ``corpus`` (``doc_id``, ``signals``), using the ``doc_id`` in ``trusted`` as positives.

    The weights are fitted on up to ``sample_size`` trusted rows and up to as many from the whole corpus. If ``prior``
    is not given, it is estimated from the scores of all rows. Rows with null signals are ignored, and trusted ids
    are deduplicated. If there are no trusted rows, the model always predicts the prior, which defaults to 0.5.
    """
    if prior is not None and not 0 < prior < 1:
        raise ValueError("prior must lie between 0 and 1")
    trusted_ids = (
        trusted.select("doc_id").distinct().withColumn("is_trusted", lit(True))
    )
    training_df = (
        corpus.select("doc_id", "signals")
        .filter(col("signals").isNotNull())
        .join(trusted_ids, "doc_id", "left")
    )
    training_df = stored(training_df)
    positives, unlabelled = (
        flatten_list_column(
            bounded_sample(df, "doc_id", sample_size).toArrow()["signals"]
        )[0].reshape(-1, len(SIGNALS))
        for df in (training_df.filter("is_trusted"), training_df)
    )
    if not len(positives):
        prior = 0.5 if prior is None else prior
        return QualityModel(
            LogisticScorer([0.0] * len(SIGNALS), math.log(prior / (1 - prior))), prior
        )
    if prior is None:
        prior = estimate_prior(training_df, _fit_trusted_ranker(positives, unlabelled))
    return QualityModel(fit_nnpu_scorer(positives, unlabelled, prior), prior)


def score_quality(corpus: DataFrame, model: QualityModel) -> DataFrame:
    """Add a quality ``score`` from 0 to 1 based on ``signals``. Higher is better, and null or blank text scores 0."""
    return corpus.withColumn("score", coalesce(model.scorer.probability(), lit(0.0)))


def estimate_prior(df: DataFrame, ranker: LogisticScorer) -> float:
    """Estimate the fraction of good text in ``df``, where known positives are flagged by ``is_trusted``.

    Nearly all text above a high enough score threshold is good, so the prior is the fraction of all rows above it
    divided by the fraction of trusted rows above it. The threshold minimises an upper confidence bound on this ratio.
    """
    score_bin = floor(ranker.probability() * _SCORE_BINS).alias("bin")
    histogram = df.groupBy(score_bin).agg(count("*"), count("is_trusted")).collect()
    tail_counts = np.array(sorted(histogram, reverse=True))[:, 1:].cumsum(axis=0)
    (n_all, n_trusted), tail_counts = (
        tail_counts[-1],
        tail_counts[tail_counts[:, 1] > 0],
    )
    all_fraction = tail_counts[:, 0] / n_all
    trusted_fraction = tail_counts[:, 1] / n_trusted
    margin = math.sqrt(math.log(40) / 2) * (n_all**-0.5 + n_trusted**-0.5)
    best_bin = ((all_fraction + margin) / trusted_fraction).argmin()
    return float(
        np.clip(all_fraction[best_bin] / trusted_fraction[best_bin], *_PRIOR_RANGE)
    )


def fit_nnpu_scorer(
    positives: np.ndarray, unlabelled: np.ndarray, prior: float
) -> LogisticScorer:
    """Fit a scorer by minimising the non-negative positive-unlabelled (nnPU) risk with the sigmoid loss."""

    def compute_logit_gradients(
        positive_probs: np.ndarray, unlabelled_probs: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        positive_grad = prior * positive_probs * (1 - positive_probs)
        unlabelled_grad = unlabelled_probs * (1 - unlabelled_probs)
        if unlabelled_probs.mean() >= prior * positive_probs.mean():
            return -2 * positive_grad, unlabelled_grad
        # The estimated risk on negatives is below zero, which is impossible for a true risk, so step to increase it.
        return positive_grad, -unlabelled_grad

    return _run_gradient_descent(
        positives, unlabelled, compute_logit_gradients, _RISK_PENALTY
    )


def _fit_trusted_ranker(
    positives: np.ndarray, unlabelled: np.ndarray
) -> LogisticScorer:
    """Fit a logistic regression of trusted versus unlabelled text, which ranks good text first without a prior."""
    return _run_gradient_descent(
        positives,
        unlabelled,
        lambda positive_probs, unlabelled_probs: (positive_probs - 1, unlabelled_probs),
        _RANKER_PENALTY,
    )


def _run_gradient_descent(
    positives: np.ndarray,
    unlabelled: np.ndarray,
    gradient_fn: Callable,
    l2_penalty: float,
) -> LogisticScorer:
    """Minimise a loss with Adam. ``gradient_fn`` maps both samples' probabilities to per-row logit gradients."""
    mean = unlabelled.mean(axis=0, dtype=float)
    scale = unlabelled.std(axis=0, dtype=float) + _LEAST_SPREAD
    samples = [
        np.insert((features - mean) / scale, 0, 1, axis=1)
        for features in (positives, unlabelled)
    ]
    weights = np.zeros(len(mean) + 1)
    optimizer = Adam([weights], _LEARNING_RATE, _PASSES)
    for _ in range(_PASSES):
        logit_grads = gradient_fn(*(sigmoid(sample @ weights) for sample in samples))
        gradient = sum(
            grad @ sample / len(sample)
            for grad, sample in zip(logit_grads, samples, strict=True)
        )
        optimizer.step([gradient + l2_penalty * np.append(0, weights[1:])])
    unscaled_weights = weights[1:] / scale
    return LogisticScorer(
        unscaled_weights.tolist(), float(weights[0] - unscaled_weights @ mean)
    )


def _classify_character(character: str) -> int:
    category = unicodedata.category(character)
    if character.isspace():
        kind = "line_break" if character == "\n" else "space"
    elif category[0] in "LMN":
        kind = (
            "upper" if category == "Lu" else "digit" if category[0] == "N" else "lower"
        )
    elif character in ".。":
        kind = "stop"
    elif character in ",;:、，":
        kind = "pause"
    else:
        kind = (
            "quote"
            if character in "\"'" or category in ("Pi", "Pf", "Ps", "Pe", "Pd")
            else "symbol"
        )
    return CHARACTER_KINDS.index(kind)


def _compute_signals(text: str, character_map: CharacterMap) -> np.ndarray | None:
    words = split_words(text)
    if not words:
        return None
    hashes = hash_words(words)
    lines = [line for line in text.split("\n") if line]
    length_buckets = np.searchsorted(
        _WORD_LENGTH_BOUNDS, np.fromiter(map(len, words), np.int64, len(words))
    )
    ngrams = [hash_ngrams(hashes, n) for n in _REPETITION_NGRAM_SIZES]
    fractions = [
        *np.bincount(character_map(text), minlength=len(CHARACTER_KINDS)) / len(text),
        *np.bincount(length_buckets, minlength=len(_WORD_LENGTH_BOUNDS) + 1)
        / len(words),
        *(
            (len(ngram_hashes) - len(distinct(ngram_hashes))) / len(words)
            for ngram_hashes in ngrams
        ),
        np.count_nonzero(hashes[1:] == hashes[:-1]) / len(words),
        1 - len(set(lines)) / len(lines),
    ]
    # The square root stabilises variance, so small and large fractions have similar noise.
    return np.array(
        [*np.sqrt(fractions), math.log10(len(words)), len(words) ** -0.5], np.float32
    )
