"""Toxicity scores from a convolutional classifier, and thresholds calibrated for each language.

The score depends only on the text. Model confidence usually varies by language, so the decision threshold is
calibrated per language on all labelled documents. A model is overconfident on its own training texts, so those
texts use out-of-fold scores for calibration.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    floor,
    least,
    lit,
    octet_length,
    sequence,
    struct,
    transform,
    xxhash64,
)

from footfall.llm.batches import with_text_columns
from footfall.llm.convnet import ConvolutionalClassifier
from footfall.llm.frames import bounded_sample, select_texts_with_id, prepare_join_side

TEXTS_PER_CLASS = 2_000
BYTES_PER_CLASS = 8 * 2**20
BYTES_PER_TEXT = 2**18
DEFAULT_THRESHOLD = 0.5
MIN_EXAMPLES = 10
NUM_FOLDS = 5

_THRESHOLD_STEPS = 100


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    texts_per_class: int = TEXTS_PER_CLASS,
    bytes_per_class: int = BYTES_PER_CLASS,
    bytes_per_text: int = BYTES_PER_TEXT,
) -> ConvolutionalClassifier:
    """Train a classifier on the sample that ``collect_training_sample`` draws from ``docs`` and ``labels``."""
    return fit_to_sample(
        collect_training_sample(
            docs, labels, texts_per_class, bytes_per_class, bytes_per_text
        )
    )


def collect_training_sample(
    docs: DataFrame,
    labels: DataFrame,
    texts_per_class: int = TEXTS_PER_CLASS,
    bytes_per_class: int = BYTES_PER_CLASS,
    bytes_per_text: int = BYTES_PER_TEXT,
) -> list[Row]:
    """Collect a sample of ``docs`` (``doc_id``, ``text``) labelled 0 or 1 in ``labels`` (``doc_id``, ``toxic``).

    Each class is capped at ``texts_per_class`` texts and ``bytes_per_class`` bytes. Texts are never truncated; those
    larger than ``bytes_per_text`` are excluded so that a few long ones cannot exhaust the byte budget. Texts are
    deduplicated within each class, null labels are ignored, and a document with conflicting labels counts as toxic.
    """
    labels = _deduplicate_labels(labels)
    clean, toxic = (
        bounded_sample(labels.filter(col("toxic") == cls), "doc_id", texts_per_class)
        for cls in (0, 1)
    )
    sample = (
        select_texts_with_id(docs)
        .join(broadcast(clean.union(toxic)), "doc_id")
        .drop("doc_id")
    )
    sample = sample.filter(octet_length("text") <= bytes_per_text).distinct()
    class_window = Window.partitionBy("toxic").orderBy(xxhash64("text"), "text")
    sample = sample.withColumn("filled", F.sum(octet_length("text")).over(class_window))
    sample = with_text_hash(sample.filter(col("filled") <= bytes_per_class))
    return sorted(sample.select("toxic", "filled", "text", "text_hash").collect())


def fit_to_sample(sample: Sequence[Row]) -> ConvolutionalClassifier:
    """Train a classifier on rows returned by ``collect_training_sample``."""
    return ConvolutionalClassifier(
        [row.text for row in sample], np.array([row.toxic for row in sample], bool)
    )


def with_text_hash(docs: DataFrame) -> DataFrame:
    """Add a ``text_hash`` column that identifies a training text and its duplicates. Null text is treated as empty."""
    return docs.withColumn(
        "text_hash", xxhash64(coalesce(col("text").cast("string"), lit("")))
    )


def score_toxicity(docs: DataFrame, model: ConvolutionalClassifier) -> DataFrame:
    """Add a ``score`` from 0 to 1, higher for toxic text, computed on the full ``text`` without truncation.

    Null or empty text gets the same score as text with no in-vocabulary words. Every row, including duplicates, is
    scored independently. An existing ``score`` column is replaced and all other columns are preserved.
    """
    return with_text_columns(
        docs, lambda texts: [model.probabilities(texts)], "score double"
    )


def with_out_of_fold_scores(
    scored: DataFrame, sample: Sequence[Row], folds: int = NUM_FOLDS
) -> DataFrame:
    """Replace ``score`` with an out-of-fold score for each row whose ``text_hash`` is in ``sample``.

    The texts of each class are assigned round-robin to ``folds`` folds. One task per fold scores the held-out texts
    with a model trained on the remaining folds. All other rows keep their score.
    """
    if folds < 2:
        raise ValueError("folds must be at least 2")

    def score_folds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = list({row.text_hash: row.text for row in sample}.items())
        for fold in (fold for batch in batches for fold in batch["id"].to_pylist()):
            held_out = dict(texts[fold::folds])
            model = fit_to_sample(
                [row for row in sample if row.text_hash not in held_out]
            )
            scores = pa.array(
                [model.probabilities([text])[0] for text in held_out.values()],
                pa.float64(),
            )
            yield pa.record_batch(
                {
                    "text_hash": pa.array(list(held_out), pa.int64()),
                    "_unseen_score": scores,
                }
            )

    fold_ids = scored.sparkSession.range(folds, numPartitions=folds)
    rescored = prepare_join_side(
        fold_ids.mapInArrow(score_folds, "text_hash long, _unseen_score double")
    )
    joined = scored.join(rescored, "text_hash", "left")
    return joined.withColumn("score", coalesce("_unseen_score", "score")).select(
        *scored.columns
    )


def calibrate_thresholds(
    scored: DataFrame, labels: DataFrame, min_examples: int = MIN_EXAMPLES
) -> DataFrame:
    """Return the ``threshold``, in steps of 0.01, that maximises F1 over all labelled rows of each ``lang``.

    Ties go to the threshold closest to 0.5, then to the lower one. Null languages and those with fewer than
    ``min_examples`` labelled rows in either class are omitted. Scores are binned before the shuffle by language, which
    keeps skewed languages cheap.
    """
    labelled = (
        scored.select("doc_id", "lang", "score")
        .dropna()
        .join(_deduplicate_labels(labels), "doc_id")
    )
    bins = labelled.groupBy(
        "lang", floor(col("score") * _THRESHOLD_STEPS).alias("step")
    )
    bins = bins.agg(F.sum("toxic").alias("toxic"), count("*").alias("rows"))
    lang_stats = bins.groupBy("lang").agg(
        collect_list(struct("step", "toxic", "rows")).alias("bins"),
        F.sum("toxic").alias("n_toxic"),
        F.sum(col("rows") - col("toxic")).alias("n_clean"),
    )

    def build_sort_key(step: Column) -> Column:
        flagged = F.filter("bins", lambda score_bin: score_bin["step"] >= step)
        tp, n_flagged = (
            aggregate(flagged[name], expr("0L"), lambda a, b: a + b)
            for name in ("toxic", "rows")
        )
        f1 = 2 * tp / (n_flagged + col("n_toxic"))
        return struct(
            -f1, F.abs(step - DEFAULT_THRESHOLD * _THRESHOLD_STEPS), step.alias("step")
        )

    best = array_min(
        transform(sequence(lit(1), lit(_THRESHOLD_STEPS - 1)), build_sort_key)
    )
    eligible_langs = lang_stats.filter(
        least("n_toxic", "n_clean") >= max(min_examples, 1)
    )
    return eligible_langs.select(
        "lang", (best["step"] / _THRESHOLD_STEPS).alias("threshold")
    )


def flag_toxic(scored: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Add the ``threshold`` for each row's ``lang`` (default 0.5) and ``flagged``, true if ``score >= threshold``."""
    rows = scored.drop("threshold", "flagged")
    joined = rows.join(
        prepare_join_side(thresholds, octet_length("lang")), "lang", "left"
    )
    threshold = coalesce("threshold", lit(DEFAULT_THRESHOLD))
    return joined.withColumns(
        {"threshold": threshold, "flagged": col("score") >= threshold}
    )


def _deduplicate_labels(labels: DataFrame) -> DataFrame:
    valid_labels = labels.select("doc_id", col("toxic").cast("int")).filter(
        col("toxic").isin(0, 1)
    )
    return valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
